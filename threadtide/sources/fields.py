"""Post schemas, supplied at runtime as fields with defaults. Each field's type is inferred from its default."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from threadtide.sources.tables import POST_TYPES, SCHEMAS, read_parquet, table_path

# Each field becomes a column, so a schema table with more rows than this is rejected as invalid.
MAX_FIELDS = 10_000


@dataclass(frozen=True)
class Field:
    name: str
    default: str | int | bool

    @property
    def data_type(self) -> str:
        return {bool: "boolean", int: "bigint"}.get(type(self.default), "string")

    @property
    def json_key(self) -> str:
        return json.dumps(self.name)

    @property
    def json_default(self) -> str:
        return json.dumps(self.default)

    @property
    def cell_default(self) -> str:
        return str(self.default)


Schemas = dict[str, list[Field]]


def field_names(schema: list[Field]) -> list[str]:
    return [field.name for field in schema]


def _load_schemas_from_table(spark: SparkSession, path: str) -> Schemas:
    rows = read_parquet(spark, path, SCHEMAS["field_defaults"]).take(MAX_FIELDS + 1)
    if len(rows) > MAX_FIELDS:
        raise ValueError(f"{path} lists more than {MAX_FIELDS} fields")
    schemas: Schemas = {}
    for row in sorted(
        set(rows), key=lambda row: (row.post_type, row.ordinal, row.field_name)
    ):
        schemas.setdefault(row.post_type, []).append(
            Field(row.field_name, json.loads(row.default_json))
        )
    return schemas


def _load_fields_from_json(spark: SparkSession, path: str) -> list[Field]:
    defaults = json.loads(spark.read.text(path, wholetext=True).first().value)
    return [Field(name, default) for name, default in defaults.items()]


def load_schemas(
    spark: SparkSession, data_dir: str, schema_path: str | None = None
) -> Schemas:
    """Load the ordered list of fields for each post type.

    `schema_path` is either a `.parquet` table like `field_defaults` (the default) or a directory of
    `<post type>_schema.json` files, each containing one object that maps field names to defaults.
    """
    path = str(schema_path or table_path(data_dir, "field_defaults")).rstrip("/")
    if path.endswith(".parquet"):
        return _load_schemas_from_table(spark, path)
    return {
        post_type: _load_fields_from_json(spark, f"{path}/{post_type}_schema.json")
        for post_type in POST_TYPES
    }
