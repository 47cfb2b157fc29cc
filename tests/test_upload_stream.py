from pyspark.sql import functions as F

from txlens.plans.ingest import parse_uploads
from txlens.sources.tables import UPLOAD_LINES_SCHEMA, read_table
from txlens.streaming import uploads


def _key(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_stream_equals_batch(spark, sf001):
    got = uploads.run_stream_ingest_uploads(spark, sf001)
    rows, _ = parse_uploads(read_table(spark, sf001, "upload_lines"))
    assert _key(got.collect()) == _key(rows.select(*got.columns).collect())


def test_stream_rejects_equal_batch(spark, sf001):
    got = uploads.run_stream_upload_rejects(spark, sf001)
    _, rejects = parse_uploads(read_table(spark, sf001, "upload_lines"))
    assert _key(got.collect()) == _key(rejects.select(*got.columns).collect())


def test_headers_after_data_and_restart(spark, sf0001, scratch_dir):
    """Data lines arrive before their header; a third run with nothing new changes nothing."""
    lines = read_table(spark, sf0001, "upload_lines")
    src = f"{scratch_dir}/src"
    lines.where(F.col("line_no") > 1).coalesce(1).write.parquet(f"{src}/a")
    base, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"

    def run():
        stream = spark.readStream.schema(UPLOAD_LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        uploads.ingest_upload_stream(stream, base, ck)

    run()
    lines.where(F.col("line_no") == 1).coalesce(1).write.parquet(f"{src}/b")
    run()
    run()
    rows, rejects = parse_uploads(lines)
    got_rows = uploads.current_output(spark, base, "rows")
    got_rejects = uploads.current_output(spark, base, "rejects")
    assert _key(got_rows.select(*rows.columns).collect()) == _key(rows.collect())
    assert _key(got_rejects.select(*rejects.columns).collect()) == _key(rejects.collect())
