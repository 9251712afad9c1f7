"""Read, validate and parse driver roster exports. Each file contains one JSON array of drivers."""

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
    VariantType,
)

from fleetlake.schemas import DRIVER, ROSTER_ENTRY


def read_roster_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON files at `path` into the `ROSTER_FILE` schema, using the modification time as `exported_at`."""
    return (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.json")
        .select(
            F.col("_metadata.file_name"),
            F.col("modificationTime").alias("exported_at"),
            F.col("content").cast("string").alias("json_text"),
        )
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace each leaf type with `VariantType`, so that parsed values keep their original JSON types."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    return VariantType()


def _matches_type(value: Column, expected_type: DataType) -> Column:
    """Check whether a value parsed with a `_to_variant_schema` schema is missing, null or of the expected type."""
    if isinstance(expected_type, StructType):
        return functools.reduce(
            operator.and_,
            [
                _matches_type(value[field.name], field.dataType)
                for field in expected_type
            ],
        )
    actual_type = F.schema_of_variant(value)
    if isinstance(expected_type, IntegerType):
        matches = (actual_type == "BIGINT") & value.try_cast("int").isNotNull()
    elif isinstance(expected_type, DoubleType):
        matches = actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    else:
        matches = actual_type == "STRING"
    return value.isNull() | F.is_variant_null(value) | matches


def _is_valid_roster_json(json_text: Column) -> Column:
    """Check whether `json_text` is exactly one JSON array of well-typed driver objects. Unknown fields are ignored.

    `from_json` alone is too permissive: it accepts a single object as an array, coerces numbers to strings, and
    ignores trailing content. Instead, the text is embedded in a wrapper object, followed by its own digest, and parsed
    strictly. The parsed digest matches only if the text is exactly one JSON value.
    """
    digest = F.md5(json_text)
    entries_type = ArrayType(_to_variant_schema(ROSTER_ENTRY))
    wrapper = F.from_json(
        F.concat(
            F.lit('{"entries":'), json_text, F.lit(',"digest":"'), digest, F.lit('"}')
        ),
        StructType()
        .add("entries", entries_type)
        .add("digest", "string")
        .add("error", "string"),
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "error",
        },
    )

    def is_valid_roster(parsed: Column) -> Column:
        entries_valid = F.forall(
            parsed["entries"],
            lambda entry: entry.isNotNull() & _matches_type(entry, ROSTER_ENTRY),
        )
        return parsed["error"].isNull() & (parsed["digest"] == digest) & entries_valid

    # Bind the wrapper to a lambda variable so that it is parsed only once, however often it is referenced.
    return F.exists(F.array(wrapper), is_valid_roster).eqNullSafe(True)


def find_malformed_rosters(roster_files: DataFrame) -> DataFrame:
    """Return the files that are truncated, empty, invalid JSON, or not an array of drivers."""
    return roster_files.filter(~_is_valid_roster_json(F.col("json_text")))


def parse_roster_entries(roster_files: DataFrame) -> DataFrame:
    """Explode valid files into one flat row per entry, with `file_name`, `exported_at` and the array index `place`.

    A malformed file is skipped entirely, even if some of its entries are complete.
    """
    entries = F.from_json("json_text", ArrayType(ROSTER_ENTRY))
    return (
        roster_files.filter(_is_valid_roster_json(F.col("json_text")))
        .select(
            "file_name",
            "exported_at",
            F.posexplode_outer(entries).alias("place", "entry"),
        )
        .filter(F.col("place").isNotNull())
        .select("file_name", "exported_at", "place", "entry.*", "entry.location.*")
        .select("file_name", "exported_at", "place", *DRIVER.names)
    )
