"""Table specifications of the music warehouse: column types, keys and relationships.

Staging tables keep the JSON values at full precision; the star tables narrow them to the
warehouse types (``decimal(9,5)`` durations, ``smallint`` calendar parts, and so on).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


STAGING_DECIMAL = T.DecimalType(38, 18)

# Fields read from each song file, in staging order.
SONG_FIELDS = ["artist_id", "artist_name", "artist_location", "artist_latitude",
               "artist_longitude", "song_id", "title", "year", "duration"]

# Fields of a log line that a play must carry, in staging order.
PLAY_TEXT_FIELDS = ["song", "artist", "firstName", "lastName", "gender", "level", "sessionId",
                    "location", "userAgent"]
PLAY_REQUIRED_FIELDS = PLAY_TEXT_FIELDS + ["ts"]

SONG_STAGING = _struct([
    ("id", T.LongType()),
    ("source_path", T.StringType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("artist_location", T.StringType()),
    ("artist_latitude", STAGING_DECIMAL),
    ("artist_longitude", STAGING_DECIMAL),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("year", T.IntegerType()),
    ("duration", STAGING_DECIMAL),
])

LOG_STAGING = _struct([
    ("id", T.LongType()),
    ("source_path", T.StringType()),
    ("line_no", T.IntegerType()),
    ("song", T.StringType()),
    ("artist", T.StringType()),
    ("user_id", T.IntegerType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("level", T.StringType()),
    ("session_id", T.StringType()),
    ("location", T.StringType()),
    ("user_agent", T.StringType()),
    ("ts", T.TimestampNTZType()),
    ("hour", T.IntegerType()),
    ("day", T.IntegerType()),
    ("week", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("weekday", T.BooleanType()),
])


@dataclass(frozen=True)
class TableSpec:
    """A star table: its schema, primary key, NOT NULL columns and string length limits."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        """Column list for CREATE TABLE."""
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


SONGPLAYS = TableSpec(
    "songplays",
    _struct([
        ("songplay_id", T.LongType()),
        ("start_time", T.TimestampNTZType()),
        ("user_id", T.IntegerType()),
        ("level", T.StringType()),
        ("song_id", T.StringType()),
        ("artist_id", T.StringType()),
        ("session_id", T.IntegerType()),
        ("location", T.StringType()),
        ("user_agent", T.StringType()),
    ]),
    key=("songplay_id",),
    not_null=("start_time", "user_id", "song_id", "artist_id"),
    max_length={"level": 4, "song_id": 18, "artist_id": 18},
)

USERS = TableSpec(
    "users",
    _struct([
        ("user_id", T.IntegerType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("gender", T.StringType()),
        ("level", T.StringType()),
    ]),
    key=("user_id",),
    max_length={"level": 4},
)

SONGS = TableSpec(
    "songs",
    _struct([
        ("song_id", T.StringType()),
        ("title", T.StringType()),
        ("artist_id", T.StringType()),
        ("year", T.ShortType()),
        ("duration", T.DecimalType(9, 5)),
    ]),
    key=("song_id",),
    max_length={"song_id": 18, "artist_id": 18},
)

ARTISTS = TableSpec(
    "artists",
    _struct([
        ("artist_id", T.StringType()),
        ("name", T.StringType()),
        ("location", T.StringType()),
        ("latitude", T.DecimalType(7, 5)),
        ("longitude", T.DecimalType(8, 5)),
    ]),
    key=("artist_id",),
    max_length={"artist_id": 18},
)

TIME = TableSpec(
    "time",
    _struct([
        ("start_time", T.TimestampNTZType()),
        ("hour", T.ShortType()),
        ("day", T.ShortType()),
        ("week", T.ShortType()),
        ("month", T.ShortType()),
        ("year", T.ShortType()),
        ("weekday", T.BooleanType()),
    ]),
    key=("start_time",),
)

STAR_TABLES: dict[str, TableSpec] = {t.name: t for t in (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)}

# Log files already loaded into the warehouse and how many lines of each; published with the
# tables it describes, so an incremental load and its record of loaded lines change together.
LOADED_LOG_FILES = TableSpec("loaded_log_files", _struct([("path", T.StringType()), ("lines", T.IntegerType())]),
                             key=("path",))

# Catalog files whose songs all loaded plays have been matched with. Each pair of a play and a catalog record thus
# becomes a fact row once, whichever of the two arrives later.
MATCHED_SONG_FILES = TableSpec("matched_song_files", _struct([("path", T.StringType())]), key=("path",))

# The numbers of the fact rows that came from each log file, one range for each load that added some.
SONGPLAY_FILES = TableSpec("songplay_files", _struct([("path", T.StringType()), ("first", T.LongType()), ("last", T.LongType())]),
                           key=("path", "first"))

WAREHOUSE_TABLES: dict[str, TableSpec] = {**STAR_TABLES, LOADED_LOG_FILES.name: LOADED_LOG_FILES,
                                          MATCHED_SONG_FILES.name: MATCHED_SONG_FILES, SONGPLAY_FILES.name: SONGPLAY_FILES}


@dataclass(frozen=True)
class Relationship:
    """A foreign key: child_table.child_column references parent_table.parent_column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child_table}.{self.child_column}"


RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("songplays", "start_time", "time", "start_time"),
    Relationship("songplays", "user_id", "users", "user_id"),
    Relationship("songplays", "song_id", "songs", "song_id"),
    Relationship("songplays", "artist_id", "artists", "artist_id"),
    Relationship("songs", "artist_id", "artists", "artist_id"),
)

# Lookup columns the warehouse lays its tables out by, and a key that splits their large values.
CLUSTER_KEYS = {"songplays": ("start_time", "songplay_id"), "songs": ("artist_id", "song_id")}

# Columns that tables are searched by but not sorted by; their files get bloom filters.
LOOKUP_COLUMNS = {"songplays": ("user_id", "song_id", "artist_id")}
