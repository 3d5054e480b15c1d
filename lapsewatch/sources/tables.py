"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources import files

SCHEMAS = {
    "invoice_lines": (
        "invoice string, stock_code string, description string, quantity bigint, "
        "invoice_date timestamp_ntz, price decimal(12,2), customer_id bigint, country string"
    ),
    "export_lines": "file_name string, line_no bigint, raw_line string",
    "model_scores": "customer_id bigint, window_name string, model_name string, p_churn double",
    "stored_candidates": (
        "customer_id bigint, retrieval_rank int, item_internal_id bigint, score float, "
        "stock_code string"
    ),
    "item_vectors": "stock_code string, item_internal_id bigint, embedding array<float>",
    "recommend_requests": (
        "request_id bigint, requested_at timestamp_ntz, customer_id bigint, top_k int, "
        "use_llm_reranker boolean"
    ),
    "rerank_replies": (
        "reply_id bigint, customer_id bigint, replied_at timestamp_ntz, reply_text string"
    ),
}

LINE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_table_from_path(spark, table_path(data_dir, name), name)


def read_table_from_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so wrap the file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)
