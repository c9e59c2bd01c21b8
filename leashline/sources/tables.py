"""Access to a directory of input tables, each stored as `<name>.parquet` or `<name>.csv` (file or directory)."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from leashline import rules
from leashline.sources import storage
from leashline.sources.formats import create_local_table, read_csv, write_csv
from leashline.sources.schemas import MARKETPLACE_TABLES, SCHEMAS

# Session config keys: a comma-separated list of CSV tables to read in multiline mode, and whether
# to fall back to the standard services when the catalog is missing.
MULTI_LINE_SETTING = "spark.leashline.multiLineTables"
STANDARD_SERVICES_SETTING = "spark.leashline.standardServices"

_FREE_TEXT_TABLES = "reviews,pet_owners,walkers,pets,service_catalog"

# Alternative file names accepted for a table.
_ALIASES = {"pet_owners": ("clients",)}


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of table `name`, preferring Parquet if both formats exist."""
    for stem in (name, *_ALIASES.get(name, ())):
        for path in (f"{folder}/{stem}.parquet", f"{folder}/{stem}.csv"):
            if storage.exists(spark, path):
                return path
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` with its declared schema."""
    try:
        path = table_path(spark, folder, name)
    except FileNotFoundError:
        allow_fallback = (
            name == "service_catalog"
            and spark.conf.get(STANDARD_SERVICES_SETTING, "false") == "true"
        )
        if not (allow_fallback and storage.exists(spark, folder)):
            raise
        return create_local_table(spark, rules.STANDARD_SERVICES, SCHEMAS[name])
    if path.endswith(".csv"):
        multi_line = name in spark.conf.get(
            MULTI_LINE_SETTING, _FREE_TEXT_TABLES
        ).split(",")
        return read_csv(spark, path, SCHEMAS[name], multi_line)
    # Select explicitly, since partition discovery can add columns or move them to the end.
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(SCHEMAS[name].names)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to `<name>.csv` and return a DataFrame that reads it back.

    No directory is created for an empty table. Existing output from a previous run is still
    overwritten, so stale rows are never mistaken for current ones.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}.csv"
    if storage.exists(spark, path) or not rows.isEmpty():
        return write_csv(rows, path)
    return create_local_table(spark, [], rows.schema)


@dataclass(frozen=True)
class Tables:
    """A job's input tables, read by name, e.g. `tables["bookings"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def marketplace(self) -> dict[str, DataFrame]:
        """Return the six core marketplace tables, keyed by name."""
        return {name: self[name] for name in MARKETPLACE_TABLES}

    def fingerprint(self, *names: str) -> str:
        """Return a short hash of the path, size and modification time of every file in these tables."""
        files = [file for name in names for file in self[name].inputFiles()]
        if not files:
            return "0"
        files_df = self.spark.read.format("binaryFile").load(
            [unquote(file) for file in files]
        )
        return files_df.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
