"""Table scans with declared schemas, and the bundle of inputs the operators take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscope.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _strip_nullability(dtype):
    from pyspark.sql.types import ArrayType, StructField

    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_strip_nullability(dtype.elementType), True)
    return dtype


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Fail when a declared column is missing from ``stored`` or has another type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"{name}.{field.name} is missing")
        elif _strip_nullability(by_name[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"{name}.{field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


_CHECKED: dict[tuple[str, str], None] = {}


def table_location(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    name: str,
    schema: StructType | None = None,
    check: bool = True,
) -> DataFrame:
    """Read table ``name`` under ``path`` with its declared schema.

    With ``check`` the stored footer schema is compared first, so a renamed or retyped
    column fails here instead of silently reading as nulls.
    """
    declared = schema or TABLES[name]
    location = table_location(path, name)
    key = (location, declared.simpleString())
    if check and key not in _CHECKED:
        # The footer is read once per location and declared schema in this process.
        check_schema(name, spark.read.parquet(location).schema, declared)
        _CHECKED[key] = None
    return spark.read.schema(declared).parquet(location)


class Tables:
    """Lazily read bundle of the input tables under one folder.

    Attribute access (``t.stock_log``) returns the table's DataFrame, read once per
    bundle. ``Tables.of(spark, products=df, ...)`` builds a bundle from DataFrames,
    which is how tests feed hand-made rows.

    ``large_key`` is the number of rows above which ordered scans cut a key into parts.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, check: bool = True, large_key: int = 2_000_000):
        self.spark = spark
        self.path = path
        self.check = check
        self.large_key = large_key
        self._frames: dict[str, DataFrame] = {}
        self._memo: dict[object, object] = {}

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        bundle = cls(spark, None)
        for name, df in frames.items():
            declared = TABLES.get(name)
            if declared is not None:
                df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
            bundle._frames[name] = df
        return bundle

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.path is None:
                frames[name] = self.spark.createDataFrame([], TABLES[name])
            else:
                frames[name] = read_table(self.spark, self.path, name, check=self.check)
        return frames[name]

    def memo(self, key: object, build):
        """Build a derived value once per bundle, so one plan reuses one subtree."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]
