"""Text readers on short files that are made up for the tests."""

import pytest

from strandline.sources import text


def tables(spark, name, content):
    lines = [(1, n, line) for n, line in enumerate(content, 1)]
    return spark.createDataFrame([(1, name)], "file_id long, name string"), spark.createDataFrame(lines, "file_id long, line_no long, line string")


def test_vcf_calls(spark):
    head = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\ts2\ts1\r"
    content = [
        "##fileformat=VCFv4.2\r",
        head,
        "c1\t12\t.\tA\tC,T\t3.5\tPASS\tDB;AF=0.5,.\tGT:AD:DP:PL\t0|1:3,.,2:5:1,2,3\t./.\r",
        "c1\tx\t.\tA\tC\t.\t.\t.\tGT\t0/1\t0/1",
        "c1\t13\trs1\tA\t.\tbad\tq10;s50\t.\tDP:GT\t.:.\t7:1",
        "c1\t14\t.\tA",
        "",
    ]
    records = text.vcf_records(*tables(spark, "a.vcf", content))
    rows = {(r.line_no, r.sample): r for r in text.vcf_calls(records).collect()}
    assert set(rows) == {(3, "s1"), (3, "s2"), (5, "s1"), (5, "s2")}
    first, second, third, fourth = rows[3, "s2"], rows[3, "s1"], rows[5, "s2"], rows[5, "s1"]
    assert (first.pos, first.id, first.alts, first.qual, first.filters) == (12, None, ["C", "T"], 3.5, [])
    assert first.info == {"DB": "true", "AF": "0.5,."}
    assert (first.gt, first.phased, first.ad, first.dp, first.pl) == ([0, 1], True, [3, None, 2], 5, [1, 2, 3])
    assert (second.gt, second.phased, second.ad, second.dp) == ([-1, -1], False, None, None)
    assert (third.alts, third.qual, third.filters, third.info, third.gt, third.dp) == ([], None, ["q10", "s50"], {}, None, None)
    assert (fourth.gt, fourth.dp) == ([1], 7)
    assert {(r.line_no, r.reason) for r in text.malformed(records).collect()} == {(4, "position"), (6, "field_count")}


def test_sam_records(spark):
    content = [
        "@RG\tID:g1\tSM:sample one",
        "r1\t99\tc1\t5\t60\t4M\t=\t9\t8\tACgt\tIIII\tRG:Z:g1\tCO:Z:lane 2: re-run",
        "r2\t4\t*\t0\t0\t*\t*\t0\t0\t*\t*\r",
        "r3\t4\t*\t0\tx\t*\t*\t0\t0\t*\t*",
        "r4\t4\t*",
    ]
    records = text.sam_records(*tables(spark, "a.sam", content))
    first, second = sorted(text.sound(records).collect(), key=lambda r: r.line_no)
    assert (first.sample, first.contig, first.mate_contig, first.mate_pos, first.seq) == ("sample one", "c1", "c1", 9, "ACgt")
    assert first.tags == {"RG": "g1", "CO": "lane 2: re-run"}
    assert (second.sample, second.contig, second.pos, second.cigar, second.seq, second.qual, second.tags) == (None,) * 6 + ({},)
    assert {(r.line_no, r.reason) for r in text.malformed(records).collect()} == {(4, "mapq"), (5, "field_count")}


def test_fastq_records(spark):
    content = ["@a x", "AC", "+", "@+", "b", "AC", "+", "II", "@c", "AC", "+c", "I", "@d", "ac", "+d", "II", "@e", "AC"]
    rows = {r.record_no: r for r in text.fastq_records(*tables(spark, "a.fastq", content)).collect()}
    assert [rows[n].reason for n in range(1, 6)] == [None, "header", "quality_length", None, "missing_line"]
    assert (rows[1].qual, rows[4].seq) == ("@+", "ac")


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_fasta_tiles(spark, block):
    content = ["lost", ">a one", "ACGTAC", "", "g t\r", ">none", ">a", "ACGTACGTACGTA", ">b", "A", "C"]
    rows = text.fasta_tiles(*tables(spark, "a.fasta", content), tile=5, block=block).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 2, "a", 0, "ACGTA"), (1, 2, "a", 5, "Cgt"),
        (1, 7, "a", 0, "ACGTA"), (1, 7, "a", 5, "CGTAC"), (1, 7, "a", 10, "GTA"),
        (1, 9, "b", 0, "AC"),
    ]


def test_intervals(spark):
    bed = ["track name=x", "browser", "# note", "c1\t0\t5", "c1\t3\t9\t.\t7\t-\r", "c1\t9\t3", "c1 1 2", "c1\t-1\t2"]
    records = text.interval_records(*tables(spark, "a.bed", bed))
    rows = sorted(text.sound(records).collect(), key=lambda r: r.line_no)
    assert [(r.start0, r.end, r.name, r.score, r.strand, r.attributes) for r in rows] == [(0, 5, None, None, None, None), (3, 9, None, 7.0, "-", None)]
    assert {(r.line_no, r.reason) for r in text.malformed(records).collect()} == {(6, "end_before_start"), (7, "field_count"), (8, "bounds")}

    gff = ["c1\tx\tgene\t1\t5\t.\t?\t.\tID=g%2C1;Note=a", "###", "c1\tx\tgene\t1", "##FASTA", ">c1", "ACGT"]
    records = text.interval_records(*tables(spark, "a.gff3", gff))
    (row,) = text.sound(records).collect()
    assert (row.start0, row.end, row.name, row.score, row.strand, row.type) == (0, 5, "g,1", None, None, "gene")
    assert row.attributes == {"ID": "g,1", "Note": "a"}
    assert [r.line_no for r in text.malformed(records).collect()] == [3]
