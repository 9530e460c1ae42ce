"""Access a folder of Parquet tables from Python and DuckDB."""

from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from plumbline.sources.tables import SCHEMAS, load_table
from tests.support import brute_force

_FILES_PER_TABLE = 3
_KEYWORDS_TYPE = "array<struct<word: string, weight: double>>"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
    "keywords": pa.list_(pa.struct({"word": pa.string(), "weight": pa.float64()})),
}


class DataFolder:
    def __init__(self, path):
        self.path = str(path)

    @classmethod
    def create(cls, path: Path, tables: dict[str, list[dict]]) -> "DataFolder":
        """Write each table as multiple files so that Spark reads it into multiple partitions."""
        for name, rows in tables.items():
            columns = map(
                str.split, SCHEMAS[name].replace(_KEYWORDS_TYPE, "keywords").split(",")
            )
            schema = pa.schema(
                {column: _ARROW_TYPES[data_type] for column, data_type in columns}
            )
            (folder := path / f"{name}.parquet").mkdir(parents=True)
            for part in range(_FILES_PER_TABLE):
                table = pa.Table.from_pylist(rows[part::_FILES_PER_TABLE], schema)
                pq.write_table(table, folder / f"part-{part}.parquet")
        return cls(path)

    def table(self, spark, name):
        return load_table(spark, self.path, name)

    def rows(self, name) -> list[SimpleNamespace]:
        table = pq.read_table(f"{self.path}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    @cached_property
    def articles(self) -> list[SimpleNamespace]:
        """Return the well-formed article lines, parsed in pure Python and sorted by `line_id`."""
        parsed = filter(
            None, map(brute_force.parse_article, self.rows("article_lines"))
        )
        return sorted(parsed, key=lambda article: article.line_id)

    def sql(self, query) -> duckdb.DuckDBPyRelation:
        return self._database.sql(query)

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for path in Path(self.path).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection
