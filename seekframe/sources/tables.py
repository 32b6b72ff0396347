"""Reading the store's tables with their declared schemas.

Every table lives as ``<base_dir>/<name>.parquet``. The store's own tables
are read with the schema declared here, so a file whose physical types
drift fails early instead of changing results silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Columns of a stored document, in order. The key is (index_name, doc_type, doc_id).
DOC_SCHEMA_DDL = (
    "doc_id bigint, index_name string, doc_type string, title string, body string, "
    "lang string, status string, tags array<string>, views bigint, price double, "
    "author struct<name:string,country:string>, created_at timestamp"
)
DOC_KEY = ["index_name", "doc_type", "doc_id"]
# Fields a document source may carry, besides the key.
DOC_FIELDS = ["title", "body", "lang", "status", "tags", "views", "price", "author", "created_at"]
DOC_COLUMNS = ["doc_id", "index_name", "doc_type"] + DOC_FIELDS
# Full-text fields of a stored document; other strings are keywords.
DOC_TEXT_FIELDS = ("title", "body", "author.name")

WRITE_LOG_SCHEMA_DDL = (
    "batch_id bigint, seq int, issued_at timestamp, received_at timestamp, action string, "
    "index_name string, doc_type string, doc_id bigint, source string"
)
SEARCH_LOG_SCHEMA_DDL = (
    "request_id bigint, submitted_at timestamp, app string, index_names array<string>, "
    "doc_types array<string>, raw_query string, value string, "
    "must array<struct<field_name:string,value:string,query_type:string>>, "
    "should array<struct<field_name:string,value:string,query_type:string>>, "
    "must_not array<struct<field_name:string,value:string,query_type:string>>, "
    "orders array<struct<name:string,sort:string>>, "
    "page struct<enable:boolean,page_num:int,page_size:int>, "
    "highlight struct<enable:boolean,pre_tag:string,post_tag:string,field_name:string>"
)
GET_LOG_SCHEMA_DDL = (
    "request_id bigint, requested_at timestamp, index_name string, doc_type string, ids array<bigint>"
)
REGISTRY_SCHEMA_DDL = (
    "index_name string, created_at timestamp, number_of_shards int, number_of_replicas int, "
    "state string, settings string, dropped_at timestamp"
)
MAPPINGS_SCHEMA_DDL = (
    "index_name string, doc_type string, field_name string, field_kind string, version int, "
    "declared_at timestamp"
)

DECLARED = {
    "doc_snapshot": DOC_SCHEMA_DDL,
    "doc_ops": WRITE_LOG_SCHEMA_DDL,
    "search_requests": SEARCH_LOG_SCHEMA_DDL,
    "get_requests": GET_LOG_SCHEMA_DDL,
    "index_registry": REGISTRY_SCHEMA_DDL,
    "field_mappings": MAPPINGS_SCHEMA_DDL,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; the store's own tables use their declared schema."""
    reader = spark.read
    ddl = DECLARED.get(name)
    if ddl is not None:
        reader = reader.schema(StructType.fromDDL(ddl))
    return reader.parquet(table_path(base_dir, name))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The start-of-period document snapshot."""
    return read_table(spark, base_dir, "doc_snapshot")


def write_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bulk write log, one row per action line."""
    return read_table(spark, base_dir, "doc_ops")
