"""Tables registered in the Spark catalog so that plain SQL can query them by name.

Each table is exposed as a view over the folders of its current version. The view copies no data and does not
depend on this library. Publishing a new version atomically replaces the view definition.
"""

from collections import defaultdict

from pyspark.sql import SparkSession

from strata.columns import quote_identifier, quote_identifiers
from strata.sources.folders import Folder
from strata.sources.tables import StagedWrite, Table, TableVersion, column_types

_OWNER_PROPERTY = "strata.published"


class NamedTable(Table):
    """A table that exposes its latest published version as the view ``schema.name``.

    If the schema does not exist, it is created at ``schema_folder``, which must not contain any table data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, name: str, schema_folder: str
    ):
        super().__init__(spark, path)
        self._schema = quote_identifier(schema)
        self.sql_name = ".".join(quote_identifiers([schema, name]))
        self._schema_folder = Folder(spark, schema_folder).path

    def publish(
        self, base: TableVersion | None, staged: StagedWrite, **options
    ) -> TableVersion:
        version = super().publish(base, staged, **options)
        self.refresh_name()
        return version

    def vacuum(self) -> list[str]:
        self.refresh_name()
        return super().vacuum()

    def refresh_name(self) -> None:
        """Point the view at the latest version, retrying if another writer publishes concurrently.

        If the table does not exist, drop any view that this library created under its name.
        """
        registered_version = None
        while (latest_version := self.latest()) != registered_version:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION ?",
                [self._schema_folder],
            )
            create_sql = f"CREATE VIEW {self.sql_name} TBLPROPERTIES ('{_OWNER_PROPERTY}' = 'true')"
            self.spark.sql(
                f"{f'ALTER VIEW {self.sql_name}' if self._owns_name() else create_sql} AS {self._query(latest_version)}"
            )
            registered_version = latest_version
        if latest_version is None and self._owns_name():
            self.spark.sql(f"DROP VIEW {self.sql_name}")

    def _owns_name(self) -> bool:
        if not self.spark.catalog.tableExists(self.sql_name):
            return False
        return (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name} ('{_OWNER_PROPERTY}')")
            .first()
            .value
            == "true"
        )

    def _query(self, version: TableVersion) -> str:
        """Build the view's SQL. Table-owned folders with the same schema and masking share a single scan."""
        folder_groups = defaultdict(list)
        for folder in version.folders(version.row_parts):
            file_schema = tuple(
                sorted(
                    version.layouts.get(folder, column_types(version.schema)).items()
                )
            )
            external_path = None if self.locate(folder) != folder else folder
            folder_groups[file_schema, version.is_masked(folder), external_path].append(
                folder
            )

        scans = []
        for (file_schema, is_masked, external_path), folders in folder_groups.items():
            location = external_path or f"{self.path}/{{{','.join(folders)}}}"
            scan_sql = f"SELECT {_columns(version, dict(file_schema))} FROM parquet.{quote_identifier(location)}"
            if is_masked:
                patch_keys_table = (
                    f"parquet.{quote_identifier(self.locate(version.patch.key_folder))}"
                )
                join_condition = " AND ".join(
                    f"kept.{key} <=> patched.{key}"
                    for key in quote_identifiers(version.patch.keys)
                )
                anti_join_sql = f"({scan_sql}) kept ANTI JOIN {patch_keys_table} patched ON {join_condition}"
                scan_sql = f"SELECT /*+ BROADCAST(patched) */ * FROM {anti_join_sql}"
            scans.append(scan_sql)
        return (
            " UNION ALL ".join(scans) or f"SELECT {_columns(version, {})} WHERE false"
        )


def _columns(version: TableVersion, stored_types: dict[str, str]) -> str:
    """Build a SELECT list for the table schema, filling missing columns with null and widening narrower types."""
    source_exprs = {
        field.name: (
            quote_identifier(field.name)
            if field.name.lower() in stored_types
            else "NULL"
        )
        for field in version.schema
    }
    return ", ".join(
        f"CAST({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in version.schema
    )
