"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlens.llm.arrays import sizes_to_bounds, run_start_mask
from airlens.sources.scratch import Workspace

# Bytes of text per kernel call. The kernel's arrays use about 25 times this much memory, regardless of partition size.
BATCH_BYTES = 4 << 20

# A single value can be several megabytes, so the Parquet writer checks sizes often and keeps row groups small.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary": "false",
}

_SAMPLING_BUCKETS = 1 << 48


def create_workspace(df: DataFrame, purpose: str) -> Workspace:
    """Create a scratch workspace in the shared folder for the intermediate tables of a job on ``df``."""
    return Workspace(df.sparkSession, purpose, _WIDE_ROW_OPTIONS)


def text_column() -> Column:
    return col("text").cast("string").alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def bounded_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose first column (string, binary or list) exceeds ``batch_bytes`` by at most one row."""
    for batch in batches:
        column = batch.column(0)
        sizes = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        starts = np.flatnonzero(
            run_start_mask(
                sizes_to_bounds(sizes.fill_null(0).to_numpy())[:-1] // batch_bytes
            )
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    kernel: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to size-bounded Arrow batches of ``input_cols``.

    Only the input columns leave the JVM, and no shuffle is needed.
    """
    output_schema = arrow_schema(schema)

    def apply_kernel(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in bounded_batches(
            map(pa.RecordBatch.from_struct_array, structs), batch_bytes
        ):
            yield pa.RecordBatch.from_pydict(
                kernel(batch), output_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic so a downstream filter on an added column does not run the kernel twice.
    kernel_udf = arrow_udf(
        apply_kernel, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_col = unique_column_name(df, "_result")
    annotated_df = df.withColumn(result_col, kernel_udf(struct(*input_cols)))
    return annotated_df.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def hint_shuffle_hash(per_document_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with this narrow table as the build side, to avoid sorting the text side.

    The table grows in proportion to the corpus, so it is always partitioned like the documents and never broadcast.
    """
    return per_document_df.hint("shuffle_hash")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if ``n_chars`` is present, recompute it for rows whose text changed."""
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(text != col("text"), length).otherwise(col("n_chars"))
    return docs.withColumns(updates)


def estimate_batch_count(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> int:
    """Estimate the number of text batches. Used as a shard count, this gives about ``batch_bytes`` per shard."""
    total_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0]
    return (total_bytes or 0) // batch_bytes + 1


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    The ids are checked first to avoid shuffling the text when there are no duplicates.
    """
    non_null_df = docs.where(col("doc_id").isNotNull())
    if non_null_df.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs
    packed_df = non_null_df.select("doc_id", struct("*").alias("row"))
    deduped_df = packed_df.groupBy("doc_id").agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return deduped_df.select("row.*").union(docs.where(col("doc_id").isNull()))


def deterministic_rand(*keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random number in [0, 1), so task retries produce the same value."""
    return pmod(xxhash64(*keys), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Return a reproducible random training sample of ``docs`` with their ``quality`` labels (0 or 1).

    The sample is capped at ``max_documents`` and ``max_bytes``. Documents with null or conflicting labels are excluded,
    as are documents larger than an eighth of ``max_bytes``.
    """
    consensus_df = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where(col("quality") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "quality", deterministic_rand("doc_id").alias("lot"))
    )
    text_bytes = coalesce(octet_length("text"), lit(0))
    with create_workspace(docs, "sample") as workspace:
        selected_df = broadcast(
            workspace.table(consensus_df.orderBy("lot", "doc_id").limit(max_documents))
        )
        sample_df = deduplicate_by_doc_id(
            workspace.table(
                docs.join(selected_df, "doc_id").where(text_bytes <= max_bytes // 8)
            )
        )
        cumulative_bytes = F.sum(text_bytes).over(Window.orderBy("lot", "doc_id"))
        sample_df = sample_df.withColumn("so_far", cumulative_bytes).where(
            col("so_far") <= max_bytes
        )
        return (
            sample_df.drop("so_far")
            .toArrow()
            .sort_by([("lot", "ascending"), ("doc_id", "ascending")])
        )
