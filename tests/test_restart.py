"""Restartable jobs: a second run over the same output folder neither loses
nor double counts anything."""

from __future__ import annotations

import tempfile

import pytest

from strandline.plans import reads, reference
from strandline.streaming import stats as streaming


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_streaming_read_stats_survive_a_rerun(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(streaming.streaming_fastq_stats(spark, small, out=out), ["id"])
    second = _rows(streaming.streaming_fastq_stats(spark, small, out=out), ["id"])
    batch = _rows(reads.raw_read_stats(spark, small), ["id"])
    assert first == second == batch


def test_streaming_flagstat_matches_batch(spark, small):
    from strandline.plans import alignments

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = _rows(streaming.streaming_flagstat(spark, small, out=out), ["sample", "qc"])
    again = _rows(streaming.streaming_flagstat(spark, small, out=out), ["sample", "qc"])
    assert streamed == again == _rows(alignments.flagstat(spark, small), ["sample", "qc"])


def test_ingest_resumes_without_rewriting(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = reads.ingest_fastq(spark, small, out=out).count()
    second = reads.ingest_fastq(spark, small, out=out).count()
    assert first == second == reads.valid_reads(spark, small).count()


def test_incremental_merge_is_stable(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = reference.incremental_gvcf_merge(spark, small, out=out).count()
    second = reference.incremental_gvcf_merge(spark, small, out=out).count()
    assert first == second > 0


def _upload(spark, folder, files, reads):
    """A made-up upload area; ``files`` maps ids to names."""
    rows = [(i, f"incoming/{name}") for i, name in files.items()]
    spark.createDataFrame(rows, "file_id long, path string").write.mode("overwrite").parquet(f"{folder}/fastq_files.parquet")
    rows = [(i, n, f"@r{n}/1", "ACGT", "IIII") for i in reads for n in (1, 2)]
    schema = "file_id long, record_no long, header string, seq string, qual string"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/reads.parquet")


def test_ingest_after_a_stop_with_new_files(spark, monkeypatch):
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _upload(spark, folder, {5: "0042_1.fastq.gz", 6: "0043_1.fastq.gz"}, [5, 6])

    def stop(*args):
        raise InterruptedError

    write = reads._write_files
    with monkeypatch.context() as patch:
        patch.setattr(reads, "_write_files", lambda df, path, *keys: write(df, path, *keys) if path.endswith("reads") else stop())
        with pytest.raises(InterruptedError):
            reads.ingest_fastq(spark, folder, out=out)
    _upload(spark, folder, {1: "0007_1.fastq.gz", 5: "0042_1.fastq.gz", 6: "0043_1.fastq.gz"}, [1, 5, 6])
    for _ in range(2):
        rows = reads.ingest_fastq(spark, folder, out=out).collect()
        assert sorted((r.sample, r.file_id, r.record_no) for r in rows) == [
            (s, f, n) for s, f in (("0007", 1), ("0042", 5), ("0043", 6)) for n in (1, 2)
        ]


def test_streamed_reads_of_files_listed_later_count(spark):
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _upload(spark, folder, {1: "a_1.fastq.gz"}, [1, 2])
    assert [r.id for r in streaming.streaming_fastq_stats(spark, folder, out=out).collect()] == ["a"]
    files = [(1, "a_1.fastq.gz"), (2, "b_1.fastq.gz")]
    spark.createDataFrame(files, "file_id long, path string").write.mode("overwrite").parquet(f"{folder}/fastq_files.parquet")
    late = _rows(streaming.streaming_fastq_stats(spark, folder, out=out), ["id"])
    assert late == _rows(reads.raw_read_stats(spark, folder), ["id"]) and len(late) == 2
