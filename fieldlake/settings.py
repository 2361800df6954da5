"""Publisher details and the public URLs referenced by published records."""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import SparkSession

# Fixed as-of date that keeps the results of the predefined queries reproducible.
# Entry points take the date as an argument.
REPORTING_DATE = date(2025, 6, 30)


@dataclass(frozen=True)
class Publisher:
    """Contact details and server URLs of the publishing institute.

    ``map_server_url`` is ``None`` if the institute has no map server.
    """

    organization: str = "Example Institute"
    email: str = "post@institute.example"
    website: str = "https://institute.example"
    city: str = "Exampleton"
    country: str = "Exampleland"
    store_url: str = "https://store.example"
    archive_server_url: str = "https://archives.example"
    map_server_url: str | None = "https://geo.example"

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Publisher":
        """Read each field from the ``spark.fieldlake.{field}`` config, using its default if unset."""
        values = (
            spark.conf.get(f"spark.fieldlake.{f.name}", f.default) for f in fields(cls)
        )
        return cls(*(value or None for value in values))


DEFAULT_PUBLISHER = Publisher()
