"""Schemas for the archive's tables. Every column is nullable.

Column names and order match the CSV exports, including misspellings. The order matters because
match and appearance files are mapped to their schema by position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DELIVERY = _layout(
    match_id=_ID,
    innings_no=_INT,
    over_id=_INT,
    ball_id=_INT,
    team_batting=_TEXT,
    team_bowling=_TEXT,
    striker=_ID,
    non_striker=_ID,
    bowler=_ID,
    runs_scored=_INT,
    extra_runs=_INT,
    wides=_INT,
    noballs=_INT,
    out_type=_TEXT,
    lbw=_FLAG,
    bowler_wicket=_FLAG,
    player_out=_ID,
    fielder=_ID,
    bowled_at=_TIME,
    received_at=_TIME,
    commentary=_TEXT,
)

MATCH = _layout(
    match_sk=_ID,
    match_id=_ID,
    team1=_TEXT,
    team2=_TEXT,
    match_date=_DATE,
    season_year=_INT,
    venue_name=_TEXT,
    city_name=_TEXT,
    country_name=_TEXT,
    toss_winner=_TEXT,
    match_winner=_TEXT,
    toss_name=_TEXT,
    win_type=_TEXT,
    outcome_type=_TEXT,
    manofmach=_TEXT,
    win_margin=_INT,
    country_id=_ID,
)

PLAYER = _layout(
    player_id=_ID,
    player_name=_TEXT,
    dob=_DATE,
    batting_hand=_TEXT,
    bowling_skill=_TEXT,
    country_name=_TEXT,
)

APPEARANCE = _layout(
    player_match_sk=_ID,
    playermatch_key=DecimalType(10, 0),
    match_id=_ID,
    player_id=_ID,
    player_name=_TEXT,
    dob=_DATE,
    batting_hand=_TEXT,
    bowling_skill=_TEXT,
    country_name=_TEXT,
    role_desc=_TEXT,
    player_team=_TEXT,
    opposit_team=_TEXT,
    season_year=_INT,
    is_manofthematch=_FLAG,
    age_as_on_match=_INT,
    isplayers_team_won=_FLAG,
    batting_status=_TEXT,
    bowling_status=_TEXT,
    player_captain=_TEXT,
    opposit_captain=_TEXT,
    player_keeper=_TEXT,
    opposit_keeper=_TEXT,
)

TEAM = _layout(team_id=_ID, team_name=_TEXT, league_name=_TEXT)

CORRECTION = _layout(
    correction_id=_ID,
    issued_at=_TIME,
    change_type=_TEXT,
    match_id=_ID,
    innings_no=_INT,
    over_id=_INT,
    ball_id=_INT,
    striker=_ID,
    bowler=_ID,
    runs_scored=_INT,
    extra_runs=_INT,
    wides=_INT,
    noballs=_INT,
    out_type=_TEXT,
    lbw=_FLAG,
    bowler_wicket=_FLAG,
)

LANDED_LINE = _layout(file_name=_TEXT, line_no=LongType(), line=_TEXT, landed_at=_TIME)


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return a new schema with columns appended from DDL, e.g. ``"year int, band string"``."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])


def padded(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with nulls."""
    existing = set(df.columns)
    missing = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in existing
    }
    return df.withColumns(missing).to(schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this starts no Python workers."""
    return padded(spark.range(0).select(), schema.toNullable())
