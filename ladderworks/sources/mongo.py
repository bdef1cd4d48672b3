"""Export player records to a MongoDB collection for downstream applications."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Upsert(NamedTuple):
    """Fields to upsert into player documents. Null values are ignored unless ``sets_nulls`` is true."""

    records: DataFrame
    sets_nulls: bool

    def writer_options(self, database: str, collection: str) -> dict[str, str]:
        """Return the write options for the MongoDB Spark connector."""
        return {
            "database": database,
            "collection": collection,
            "idFieldList": "player",
            "operationType": "update",
            "upsertDocument": "true",
            "ignoreNullValues": str(not self.sets_nulls).lower(),
        }

    def write(self, database: str, collection: str) -> None:
        """Upsert the player documents. Writes run on the executors.

        Requires the MongoDB Spark connector on the classpath and the URI in ``spark.mongodb.write.connection.uri``.
        """
        self.records.write.format("mongodb").mode("append").save(
            **self.writer_options(database, collection)
        )
