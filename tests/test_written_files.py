"""How many files a table leaves; all rows are made up for the tests."""

from __future__ import annotations

from strandline.plans.common import write_by_sample
from strandline.plans.reads import _write_fastq


def test_a_sample_is_written_by_one_task(spark, tmp_path):
    rows = [(f"s{i % 4}", "c", i) for i in range(400)]
    write_by_sample(spark.createDataFrame(rows, "sample string, contig string, pos long").repartition(8), str(tmp_path / "out"))
    assert sorted(p.parent.name for p in (tmp_path / "out").rglob("part-*")) == [f"sample=s{i}" for i in range(4)]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 400


def test_fastq_files_do_not_multiply_with_the_tasks(spark, tmp_path):
    rows = [(f"s{i % 3}", 1 + i % 2, f"r{i}", i, "ACGT", "IIII", "paired") for i in range(600)]
    reads = spark.createDataFrame(rows, "sample string, mate int, read_id string, record_no long, seq string, qual string, status string")
    _write_fastq(reads.repartition(8), str(tmp_path / "fastq"))
    assert len(list((tmp_path / "fastq").rglob("part-*"))) == 6
    assert spark.read.text(str(tmp_path / "fastq")).count() == 4 * 600
