"""An upload's own columns, also those that ingestion drops, in types found over the whole file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.times import valid_time
from txlens.session import materialize, scratch_path
from txlens.sources.tables import read_table
from txlens.sources.uploads import INTEGER_SHAPE, parsed_lines

_NUMBER_SHAPE = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _typed(value: Column) -> dict[str, Column]:
    """The value of a text in each type but string, null where it doesn't fit; narrow types first."""
    return {
        "bigint": F.when(value.rlike(INTEGER_SHAPE), value.try_cast("bigint")),
        "double": F.when(value.rlike(_NUMBER_SHAPE), value.try_cast("double")),
        "date": F.when(value.rlike(_DATE_SHAPE), value.try_cast("date")),
        "timestamp": valid_time(value),
        "boolean": F.when(F.lower(value).isin("true", "false"), F.lower(value) == "true"),
    }


def own_columns(lines: DataFrame) -> DataFrame:
    """``names``, ``types`` and ``values`` (text, null if empty) of every good line of accepted uploads.

    A column has the first type that fits all its values in the upload, and is a string if none
    does or it has no value. The nameless index column is left out. Types are merged within
    each task first, so only a few rows per upload are shuffled for them.
    """
    has_name = lambda name: F.trim(name) != ""
    fields = F.filter("fields", lambda _, i: has_name(F.get("own_names", i)))
    rows = parsed_lines(lines).where("reason IS NULL").select(
        "upload_id", "line_no", F.filter("own_names", has_name).alias("names"), F.transform(fields, lambda v: F.when(v != "", v)).alias("values")
    )
    cells = rows.select("upload_id", F.posexplode("values").alias("position", "value"))
    fits = {name: F.bool_and(F.when(F.col("value").isNotNull(), typed.isNotNull())) for name, typed in _typed(F.col("value")).items()}
    kinds = cells.groupBy("upload_id", "position").agg(F.coalesce(*[F.when(fit, F.lit(name)) for name, fit in fits.items()], F.lit("string")).alias("type"))
    types = kinds.groupBy("upload_id").agg(F.sort_array(F.collect_list(F.struct("position", "type")))["type"].alias("types"))
    return rows.join(types, "upload_id").select("upload_id", "line_no", "names", "types", "values")


def store_own_columns(rows: DataFrame, path: str) -> None:
    """Store ``rows`` of ``own_columns`` with their values in the types of their columns, as variants.

    Uploads lie together in the files, so opening one skips most of the others.
    """
    cell = lambda value, kind: F.coalesce(
        *[F.when(kind == name, typed.cast("variant")) for name, typed in _typed(value).items()], F.when(kind == "string", value.cast("variant"))
    )
    typed = F.zip_with("values", "types", cell).alias("values")
    rows.select("upload_id", "line_no", "names", "types", typed).hint("rebalance", "upload_id").sortWithinPartitions("upload_id", "line_no").write.parquet(path)


def browse_own_columns(stored: DataFrame, forms: DataFrame, dataset_id: int) -> DataFrame:
    """Lines of the dataset's upload with the file's own columns, typed, after ``line_no``.

    Raises ``ValueError`` where no stored upload belongs to the dataset.
    """
    form = forms.where(F.col("dataset_id") == dataset_id).orderBy("submitted_at", "upload_id").select("upload_id").first()
    rows = stored.where(F.col("upload_id") == (None if form is None else form["upload_id"]))
    header = rows.select("names", "types").first()
    if header is None:
        raise ValueError(f"dataset {dataset_id} has no stored upload")
    columns = [F.variant_get(F.col("values")[i], "$", kind).alias(name) for i, (name, kind) in enumerate(zip(*header))]
    return rows.select("line_no", *columns)


def run_upload_own_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Own columns of all uploads; their typed values are stored beside them."""
    rows = materialize(own_columns(read_table(spark, folder, "upload_lines")), "own-columns")
    store_own_columns(rows, scratch_path(spark, "typed-uploads"))
    return rows
