"""Staging: raw song files and log lines to typed, numbered staging tables.

Inputs are DataFrames of raw records, whatever their origin (a file tree read by
:mod:`cadenza.sources.files`, or a landing table):

* song files: ``path`` (relative to the catalog root) and ``body`` (whole file content);
* log lines: ``path``, ``line_no`` (1-based) and ``line`` (one physical line).

Each record is parsed once into a VARIANT (strictly: exactly one JSON object), classified
with the first reason it cannot be staged, and typed. Classification and typing happen in
one pass, and the result is written once as Parquet under the shared checkpoint folder,
so the accepted rows and the quarantine side output come from the same parse. Accepted
rows are numbered in path order (see :func:`cadenza.operators.serial.assign_serial`) when a
caller asks for the numbers; where only the order counts, their place does.

Typing rules follow the loads' notion of falsy JSON values: ``null``, ``""``, ``0``,
``0.0``, ``false``, ``[]`` and ``{}`` become NULL in every staged field, while the string
``"0"`` is a real value.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza import functions as cf
from cadenza.operators.serial import assign_serial
from cadenza.schema import LOG_STAGING, PLAY_REQUIRED_FIELDS, SONG_FIELDS, SONG_STAGING
from cadenza.session import compiled_projections, enable_duplicate_json_keys, reliable_checkpoint

QUARANTINE = "quarantine"
STRICT = "strict"

# Rejection reasons for song files, in the order they are tested.
SONG_REASONS = ("not_one_object", "missing_key", "null_key", "out_of_range")
# Rejection reasons for log lines, in the order they are tested.
LINE_REASONS = ("not_one_object", "missing_user_id", "missing_page", "missing_field",
                "bad_user_id", "bad_ts", "bad_level")

# Warehouse limits the staged values must fit: id lengths, smallint year, decimal(9,5)
# duration, decimal(7,5) latitude and decimal(8,5) longitude.
MAX_ID_LENGTH = 18
MAX_LEVEL_LENGTH = 4
#: Epoch milliseconds of the years 1 to 9999; others, such as microseconds by mistake, are rejected.
TS_RANGE = (-62_135_596_800_000, 253_402_300_799_499)
DURATION_LIMIT = 10_000
LATITUDE_LIMIT = 100
LONGITUDE_LIMIT = 1_000


class StagingError(RuntimeError):
    """Raised in strict mode when any input record is rejected."""


@dataclass
class StageResult:
    """A staged table and its quarantine side output.

    ``accepted`` holds the typed records with extra fields that reports use; ``order`` names the
    columns that tell a record's place; ``rejected`` has the record key and ``reason``;
    ``classified`` holds every parsed record with its class.
    """

    accepted: DataFrame
    order: list[str]
    schema: T.StructType
    rejected: DataFrame
    classified: DataFrame

    @property
    def ordered(self) -> DataFrame:
        """The accepted records with their place as ``id``: it sorts like the numbers, at no cost."""
        place = F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        return self.accepted.select(place.alias("id"), "*")

    @cached_property
    def rows(self) -> DataFrame:
        """The staging table, with ids 1..N, which take a sort and a write."""
        fields = [name for name in self.schema.fieldNames() if name != "id"]
        return assign_serial(self.accepted.select(*fields), self.order, "id")


def _store(classified: DataFrame) -> DataFrame:
    with compiled_projections(classified.sparkSession):
        return reliable_checkpoint(classified)


def _check_mode(mode: str) -> None:
    if mode not in (QUARANTINE, STRICT):
        raise ValueError(f"mode must be {QUARANTINE!r} or {STRICT!r}, not {mode!r}")


def _fail_if_rejected(rejected: DataFrame, what: str) -> None:
    first = rejected.limit(1).collect()
    if first:
        raise StagingError(f"{what} rejected in strict mode: {first[0].asDict()}")


# ---------------------------------------------------------------------------------------
# Generic staging of a raw dataset


def stage_dataset(raw: DataFrame, schema: T.StructType, transform: Callable[[DataFrame], DataFrame],
                  order: list[str], name: str | None = None) -> DataFrame:
    """Transform raw records, cast them to ``schema`` and number them in ``order``.

    The result has a leading ``id`` (1..N), then the order columns that ``schema`` lacks, then
    its own. With ``name`` it is also a temporary view; a name that is taken fails.
    """
    kept = [c for c in order if c not in schema.fieldNames()]
    typed = transform(raw).select(*kept, *[F.col(f.name).cast(f.dataType) for f in schema])
    staged = assign_serial(typed, order, "id")
    if name:
        staged.createTempView(name)
    return staged


def stage_untyped(raw: DataFrame, names: list[str], transform: Callable[[DataFrame], DataFrame],
                  order: list[str], name: str | None = None) -> DataFrame:
    """:func:`stage_dataset` with every column kept as text."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return stage_dataset(raw, schema, transform, order, name)


# ---------------------------------------------------------------------------------------
# Song files


def is_selected_path(path: Column) -> Column:
    """A ``.json`` file (case-sensitive) with no path component starting with ``.`` or ``_``."""
    hidden = F.exists(F.split(path, "/"), lambda part: part.startswith(".") | part.startswith("_"))
    return path.endswith(".json") & ~hidden


def select_json_files(files: DataFrame, path_column: str = "path") -> DataFrame:
    """The song files a load reads: every selected ``.json`` path at any depth."""
    return files.filter(is_selected_path(F.col(path_column)))


#: Fields that hold fractions by nature and are never read as text.
_NUMBER_FIELDS = {"length", "duration", "artist_latitude", "artist_longitude", "year"}


def _parse(df: DataFrame, text_column: str, keep: list[str], keys: list[str]) -> DataFrame:
    """Parse ``text_column`` strictly; add ``_text``, ``_ok`` (exactly one object), each field and its text ``_s_<key>``.

    Fields that are never read as text have no ``_s_<key>``.
    """
    enable_duplicate_json_keys(df.sparkSession)
    wrapped = df.select(*keep, F.col(text_column).alias("_text"),
                        cf.parse_wrapped(F.col(text_column)).alias("_wrapped"))
    texts = [k for k in keys if k not in _NUMBER_FIELDS]
    read = wrapped.select(*keep, "_text", cf.is_one_object(F.col("_text"), F.col("_wrapped")).alias("_ok"),
                          cf.first_fields(F.col("_wrapped"), keys).alias("_fields"),
                          cf.first_fields(F.col("_wrapped"), texts, "string").alias("_texts"))
    return read.select(*keep, "_text", "_ok", *[F.col(f"_fields.{k}").alias(k) for k in keys],
                       *[F.col(f"_texts.{k}").alias(f"_s_{k}") for k in texts])


def _with_types(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_t_<key>``, the JSON type name of each field, and ``_written``, the texts of all fields with fractions as such.

    The second parse that ``_written`` takes is spared where no text field holds a number with a fraction.
    """
    typed = df.select("*", *[cf.json_type(F.col(k)).alias(f"_t_{k}") for k in keys])
    fractions = reduce(or_, [F.coalesce(cf.is_fraction(F.col(f"_t_{k}")), F.lit(False)) for k in keys if k not in _NUMBER_FIELDS])
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return typed.withColumn("_written", F.when(F.col("_ok") & fractions, F.from_json("_text", schema)))


def _rounded_at_least(value: Column, limit: int) -> Column:
    return F.abs(F.round(value, 5)) >= F.lit(limit)


def classify_song_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every selected song file with ``reason`` (NULL when accepted), its typed fields and the columns ``keep``."""
    selected = select_json_files(files)
    v = _with_types(_parse(selected, "body", ["path", *keep], SONG_FIELDS), SONG_FIELDS)
    col = F.col

    def t(k):
        return col(f"_t_{k}")

    texts = {k: cf.json_text(col(k), t(k), col(f"_written.{k}"), col(f"_s_{k}")) for k in ("artist_id", "artist_name", "artist_location",
                                                       "song_id", "title")}
    decimals = {k: F.when(cf.is_truthy(col(k), t(k)), cf.json_decimal(col(k), t=t(k)))
                for k in ("artist_latitude", "artist_longitude", "duration")}
    typed = v.select(
        "path", *keep, "_ok",
        *[F.col(k).isNull().alias(f"_missing_{k}") for k in SONG_FIELDS],
        (cf.is_falsy(col("artist_id"), t("artist_id"), col("_s_artist_id"))
         | cf.is_falsy(col("song_id"), t("song_id"), col("_s_song_id"))).alias("_null_key"),
        *[x.alias(k) for k, x in texts.items()],
        *[d.alias(k) for k, d in decimals.items()],
        *[(cf.is_truthy(col(k), t(k)) & cf.json_decimal(col(k), t=t(k)).isNull()).alias(f"_bad_{k}")
          for k in decimals],
        F.when(cf.is_truthy(col("year"), t("year")), cf.json_int(col("year"), t("year"))).alias("year"),
        (cf.is_truthy(col("year"), t("year"))
         & cf.json_int(col("year"), t("year")).isNull()).alias("_bad_year"),
    )
    missing = F.lit(False)
    for k in SONG_FIELDS:
        missing = missing | col(f"_missing_{k}")
    out_of_range = (
        (F.length(col("artist_id")) > MAX_ID_LENGTH)
        | (F.length(col("song_id")) > MAX_ID_LENGTH)
        | col("_bad_year")
        | ~F.coalesce(col("year").between(-32768, 32767), F.lit(True))
        | col("_bad_duration") | col("_bad_artist_latitude") | col("_bad_artist_longitude")
        | F.coalesce(_rounded_at_least(col("duration"), DURATION_LIMIT), F.lit(False))
        | F.coalesce(_rounded_at_least(col("artist_latitude"), LATITUDE_LIMIT), F.lit(False))
        | F.coalesce(_rounded_at_least(col("artist_longitude"), LONGITUDE_LIMIT), F.lit(False))
    )
    reason = (F.when(~col("_ok"), F.lit("not_one_object"))
              .when(missing, F.lit("missing_key"))
              .when(col("_null_key"), F.lit("null_key"))
              .when(out_of_range, F.lit("out_of_range")))
    value_cols = [c for c in SONG_STAGING.fieldNames() if c not in ("id", "source_path")]
    return typed.select(F.col("path").alias("source_path"), reason.alias("reason"),
                        *[F.when(col("_ok"), col(c)).alias(c) for c in value_cols], *keep)


def validate_song_files(files: DataFrame) -> DataFrame:
    """Quarantine report: each selected song file that cannot be staged, with its first reason."""
    return (classify_song_files(files).filter(F.col("reason").isNotNull())
            .select(F.col("source_path").alias("path"), "reason"))


def stage_song_files(files: DataFrame, mode: str = QUARANTINE) -> StageResult:
    """Typed song staging table, one row per accepted song file, ids 1..N in path byte order."""
    _check_mode(mode)
    return stage_classified_songs(_store(classify_song_files(files)), mode)


def stage_classified_songs(classified: DataFrame, mode: str = QUARANTINE) -> StageResult:
    """:func:`stage_song_files` for files that are classified and stored or cached already."""
    rejected = (classified.filter(F.col("reason").isNotNull())
                .select(F.col("source_path").alias("path"), "reason"))
    if mode == STRICT:
        _fail_if_rejected(rejected, "song file")
    accepted = classified.filter(F.col("reason").isNull()).drop("reason")
    return StageResult(accepted, ["source_path"], SONG_STAGING, rejected, classified)


# ---------------------------------------------------------------------------------------
# Log lines

_EXTRA_LINE_FIELDS = ["userId", "page", "auth", "length"]


def classify_log_lines(lines: DataFrame, zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every log line with ``reason`` (NULL when stageable), ``is_play``, typed play fields and the columns ``keep``.

    Times are wall-clock times of ``zone``.

    Extra columns kept for reports: ``user_id_text`` (userId as text when truthy),
    ``page`` and ``auth`` (string values), ``length`` (number as double).
    """
    keys = list(dict.fromkeys(PLAY_REQUIRED_FIELDS + _EXTRA_LINE_FIELDS))
    v = _with_types(_parse(lines, "line", ["path", "line_no", *keep], keys), keys)
    col = F.col

    def t(k):
        return col(f"_t_{k}")

    def text(k):
        return cf.json_text(col(k), t(k), col(f"_written.{k}"), col(f"_s_{k}"))

    user_truthy = cf.is_truthy(col("userId"), t("userId"), col("_s_userId"))
    typed = v.select(
        "path", "line_no", *keep, "_ok",
        col("userId").isNull().alias("_no_user"),
        col("page").isNull().alias("_no_page"),
        user_truthy.alias("_user_truthy"),
        *[F.when(cf.is_json_string(col(k), t(k)), col(f"_s_{k}")).alias(k) for k in ("page", "auth")],
        cf.json_double(col("length"), t("length")).alias("length"),
        F.when(user_truthy, cf.raw_text(col("userId"), t("userId"), col("_written.userId"), col("_s_userId"))).alias("user_id_text"),
        cf.json_int(col("userId"), t("userId"), col("_s_userId")).alias("user_id"),
        *[col(k).isNull().alias(f"_missing_{k}") for k in PLAY_REQUIRED_FIELDS],
        *[text(k).alias(k) for k in ("song", "artist", "firstName", "lastName", "gender", "level", "sessionId", "location")],
        cf.empty_to_null(cf.strip_quotes(cf.json_text(col("userAgent"), t("userAgent"), s=col("_s_userAgent")))).alias("userAgent"),
        F.when(cf.json_long(col("ts"), t("ts")).between(*TS_RANGE), cf.json_long(col("ts"), t("ts"))).alias("ts_ms"),
        cf.raw_text(col("ts"), t("ts"), col("_written.ts"), col("_s_ts")).alias("ts_text"),
    )
    is_play = col("_ok") & col("_user_truthy") & F.coalesce(col("page") == F.lit("NextSong"), F.lit(False))
    missing = F.lit(False)
    for k in PLAY_REQUIRED_FIELDS:
        missing = missing | col(f"_missing_{k}")
    reason = (F.when(~col("_ok"), F.lit("not_one_object"))
              .when(col("_no_user"), F.lit("missing_user_id"))
              .when(col("_user_truthy") & col("_no_page"), F.lit("missing_page"))
              .when(is_play & missing, F.lit("missing_field"))
              .when(is_play & col("user_id").isNull(), F.lit("bad_user_id"))
              .when(is_play & col("ts_ms").isNull(), F.lit("bad_ts"))
              .when(is_play & (F.length(col("level")) > MAX_LEVEL_LENGTH), F.lit("bad_level")))
    ts = cf.epoch_ms_to_timestamp(col("ts_ms"), zone)
    with_reason = typed.select(
        F.col("path").alias("source_path"), "line_no", reason.alias("reason"),
        is_play.alias("is_play"), "page", "auth", "length", "user_id_text",
        "song", "artist", "user_id",
        col("firstName").alias("first_name"), col("lastName").alias("last_name"),
        "gender", "level", col("sessionId").alias("session_id"), "location",
        col("userAgent").alias("user_agent"), "ts_text", ts.alias("ts"), *keep)
    return with_reason.select(
        "*", *[c.alias(k) for k, c in cf.calendar_columns(F.col("ts")).items()])


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Quarantine report: each log line that cannot be staged, with its first reason."""
    return (classify_log_lines(lines).filter(F.col("reason").isNotNull())
            .select(F.col("source_path").alias("path"), "line_no", "reason"))


def staged_plays(classified: DataFrame) -> DataFrame:
    """The plays among classified lines: stageable lines whose user is truthy on NextSong."""
    return classified.filter(F.col("reason").isNull() & F.col("is_play"))


def stage_event_logs(lines: DataFrame, mode: str = QUARANTINE, zone: str = "UTC",
                     columns: tuple[str, ...] | None = None) -> StageResult:
    """Typed play staging table: one row per play, ids 1..N by path byte order then line_no.

    ``ts`` and the calendar columns are in the wall-clock time of ``zone``.

    ``accepted`` also has ``page``, ``auth``, ``length``, ``user_id_text`` and ``ts_text``. With ``columns`` only these
    fields of the plays are typed and stored, besides their place.
    """
    _check_mode(mode)
    classified = classify_log_lines(lines, zone)
    if columns is not None:
        classified = classified.select("source_path", "line_no", "reason", "is_play", *columns)
    classified = _store(classified)
    rejected = (classified.filter(F.col("reason").isNotNull())
                .select(F.col("source_path").alias("path"), "line_no", "reason"))
    if mode == STRICT:
        _fail_if_rejected(rejected, "log line")
    plays = staged_plays(classified).drop("reason", "is_play")
    return StageResult(plays, ["source_path", "line_no"], LOG_STAGING, rejected, classified)


def filter_next_song_plays(lines: DataFrame) -> DataFrame:
    """Lines that count as plays: exactly one JSON object, truthy userId, page ``NextSong``."""
    c = classify_log_lines(lines)
    return (c.filter(F.col("is_play"))
            .select(F.col("source_path").alias("path"), "line_no", "user_id_text"))


def stage_events_untyped(stage: StageResult) -> DataFrame:
    """The staged plays with every field kept as text, for inspection before typing."""
    return stage.accepted.select(
        "source_path", "line_no", "song", "artist",
        F.col("user_id_text").alias("user_id"),
        "first_name", "last_name", "gender", "level", "session_id", "location", "user_agent",
        F.col("ts_text").alias("ts"))


# ---------------------------------------------------------------------------------------
# The same staging stated as DuckDB SQL over the landing tables (``song_files``,
# ``log_lines``), used by the tests to cross-check the Spark jobs.

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT', 'INTEGER', 'UINTEGER')"
_INT_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'INTEGER', 'UINTEGER')"


def _sql_field(doc: str, key: str) -> str:
    return (f"json_type({doc}, '$.\"{key}\"') AS t_{key}, "
            f"json_extract_string({doc}, '$.\"{key}\"') AS s_{key}")


def _sql_falsy(key: str) -> str:
    return (f"(t_{key} IS NULL OR t_{key} = 'NULL' OR (t_{key} = 'VARCHAR' AND s_{key} = '') "
            f"OR (t_{key} = 'BOOLEAN' AND s_{key} = 'false') "
            f"OR (t_{key} IN {_NUMBER_TYPES} AND TRY_CAST(s_{key} AS DOUBLE) = 0) "
            f"OR (t_{key} = 'ARRAY' AND s_{key} = '[]') OR (t_{key} = 'OBJECT' AND s_{key} = '{{}}'))")


def _sql_text(key: str) -> str:
    return f"CASE WHEN NOT {_sql_falsy(key)} THEN s_{key} END"


def _sql_int(key: str) -> str:
    return (f"CASE WHEN t_{key} = 'VARCHAR' AND regexp_full_match(s_{key}, '-?[0-9]+') "
            f"THEN TRY_CAST(s_{key} AS INTEGER) "
            f"WHEN t_{key} IN {_INT_TYPES} THEN TRY_CAST(s_{key} AS INTEGER) END")


def _sql_decimal(key: str) -> str:
    return (f"CASE WHEN NOT {_sql_falsy(key)} AND t_{key} IN {_NUMBER_TYPES} "
            f"THEN TRY_CAST(s_{key} AS DECIMAL(38,18)) END")


_SQL_ONE_OBJECT = ("coalesce(CASE WHEN json_valid({c}) THEN json_type({c}) = 'OBJECT' "
                   "ELSE false END, false)")

# Song files classified and typed: one row per selected file, reason NULL when accepted.
CLASSIFIED_SONG_FILES_SQL = f"""
WITH sel AS (
  SELECT path, body FROM song_files
  WHERE suffix(path, '.json') AND NOT regexp_matches(path, '(^|/)[._]')
), p AS (
  SELECT path, {_SQL_ONE_OBJECT.format(c='body')} AS ok FROM sel
), b AS (
  SELECT p.path, p.ok, CASE WHEN p.ok THEN sel.body ELSE '{{}}' END AS j
  FROM p JOIN sel USING (path)
), v AS (
  SELECT path, ok, {', '.join(_sql_field('j', k) for k in SONG_FIELDS)} FROM b
), t AS (
  SELECT path, ok,
    {' OR '.join(f't_{k} IS NULL' for k in SONG_FIELDS)} AS missing,
    {_sql_falsy('artist_id')} OR {_sql_falsy('song_id')} AS null_key,
    {_sql_text('artist_id')} AS artist_id,
    {_sql_text('artist_name')} AS artist_name,
    {_sql_text('artist_location')} AS artist_location,
    {_sql_decimal('artist_latitude')} AS artist_latitude,
    {_sql_decimal('artist_longitude')} AS artist_longitude,
    {_sql_text('song_id')} AS song_id,
    {_sql_text('title')} AS title,
    CASE WHEN NOT {_sql_falsy('year')} THEN {_sql_int('year')} END AS year,
    NOT {_sql_falsy('year')} AND {_sql_int('year')} IS NULL AS bad_year,
    {_sql_decimal('duration')} AS duration,
    NOT {_sql_falsy('duration')} AND {_sql_decimal('duration')} IS NULL AS bad_duration,
    NOT {_sql_falsy('artist_latitude')} AND {_sql_decimal('artist_latitude')} IS NULL AS bad_lat,
    NOT {_sql_falsy('artist_longitude')} AND {_sql_decimal('artist_longitude')} IS NULL AS bad_lon
  FROM v
)
SELECT path AS source_path,
  CASE WHEN NOT ok THEN 'not_one_object'
       WHEN missing THEN 'missing_key'
       WHEN null_key THEN 'null_key'
       WHEN length(artist_id) > 18 OR length(song_id) > 18 OR bad_year
            OR year NOT BETWEEN -32768 AND 32767 OR bad_duration OR bad_lat OR bad_lon
            OR abs(round(duration, 5)) >= 10000 OR abs(round(artist_latitude, 5)) >= 100
            OR abs(round(artist_longitude, 5)) >= 1000 THEN 'out_of_range'
  END AS reason,
  artist_id, artist_name, artist_location, artist_latitude, artist_longitude, song_id, title,
  year, duration
FROM t
"""

VALIDATE_SONG_FILES_SQL = f"""
SELECT source_path AS path, reason FROM ({CLASSIFIED_SONG_FILES_SQL}) c WHERE reason IS NOT NULL
"""

STAGE_SONG_FILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY source_path) AS BIGINT) AS id, source_path, artist_id,
  artist_name, artist_location, artist_latitude, artist_longitude, song_id, title, year, duration
FROM ({CLASSIFIED_SONG_FILES_SQL}) c WHERE reason IS NULL
"""

LIST_JSON_FILES_SQL = """
SELECT path FROM song_files
WHERE suffix(path, '.json') AND NOT regexp_matches(path, '(^|/)[._]')
"""

_LINE_KEYS = list(dict.fromkeys(PLAY_REQUIRED_FIELDS + ["userId", "page", "auth", "length"]))
_TS_SECONDS = ("(ts_ms // 1000 + CASE WHEN ts_ms % 1000 > 500 "
               "OR (ts_ms % 1000 = 500 AND (ts_ms // 1000) % 2 = 1) THEN 1 ELSE 0 END)")

# Log lines classified and typed: one row per line, reason NULL when stageable.
CLASSIFIED_LOG_LINES_SQL = f"""
WITH p AS (
  SELECT path, line_no, line, {_SQL_ONE_OBJECT.format(c='line')} AS ok FROM log_lines
), b AS (
  SELECT path, line_no, ok, CASE WHEN ok THEN line ELSE '{{}}' END AS j FROM p
), v AS (
  SELECT path, line_no, ok, {', '.join(_sql_field('j', k) for k in _LINE_KEYS)} FROM b
), t AS (
  SELECT path, line_no, ok,
    t_userId IS NULL AS no_user, t_page IS NULL AS no_page,
    NOT {_sql_falsy('userId')} AS user_truthy,
    ok AND NOT {_sql_falsy('userId')} AND coalesce(t_page = 'VARCHAR' AND s_page = 'NextSong', false) AS is_play,
    {' OR '.join(f't_{k} IS NULL' for k in PLAY_REQUIRED_FIELDS)} AS missing,
    CASE WHEN t_page = 'VARCHAR' THEN s_page END AS page,
    CASE WHEN t_auth = 'VARCHAR' THEN s_auth END AS auth,
    CASE WHEN NOT {_sql_falsy('userId')} THEN s_userId END AS user_id_text,
    {_sql_int('userId')} AS user_id,
    {_sql_text('song')} AS song, {_sql_text('artist')} AS artist,
    {_sql_text('firstName')} AS first_name, {_sql_text('lastName')} AS last_name,
    {_sql_text('gender')} AS gender, {_sql_text('level')} AS level,
    {_sql_text('sessionId')} AS session_id, {_sql_text('location')} AS location,
    nullif(trim({_sql_text('userAgent')}, '"'), '') AS user_agent,
    CASE WHEN t_ts IN {_INT_TYPES} AND TRY_CAST(s_ts AS BIGINT) BETWEEN {TS_RANGE[0]} AND {TS_RANGE[1]}
         THEN TRY_CAST(s_ts AS BIGINT) END AS ts_ms,
    CASE WHEN t_ts IS NOT NULL AND t_ts <> 'NULL' THEN s_ts END AS ts_text,
    CASE WHEN t_length IN {_NUMBER_TYPES} THEN TRY_CAST(s_length AS DOUBLE) END AS length
  FROM v
), r AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'not_one_object'
         WHEN no_user THEN 'missing_user_id'
         WHEN user_truthy AND no_page THEN 'missing_page'
         WHEN is_play AND missing THEN 'missing_field'
         WHEN is_play AND user_id IS NULL THEN 'bad_user_id'
         WHEN is_play AND ts_ms IS NULL THEN 'bad_ts'
         WHEN is_play AND length(level) > 4 THEN 'bad_level'
    END AS reason,
    make_timestamp(CAST({_TS_SECONDS} AS BIGINT) * 1000000) AS ts
  FROM t
)
SELECT path AS source_path, line_no, reason, is_play, page, auth, length, user_id_text, ts_text, song,
  artist, user_id, first_name, last_name, gender, level, session_id, location, user_agent, ts,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
  CAST(week(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month,
  CAST(year(ts) AS INTEGER) AS year, isodow(ts) < 6 AS weekday
FROM r
"""

VALIDATE_EVENT_LINES_SQL = f"""
SELECT source_path AS path, line_no, reason FROM ({CLASSIFIED_LOG_LINES_SQL}) c
WHERE reason IS NOT NULL
"""

# Staged plays with every report column (``wide``), numbered by path then line.
STAGED_PLAYS_WIDE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY source_path, line_no) AS BIGINT) AS id, *
FROM ({CLASSIFIED_LOG_LINES_SQL}) c WHERE reason IS NULL AND is_play
"""

STAGE_EVENT_LOGS_SQL = f"""
SELECT id, source_path, line_no, song, artist, user_id, first_name, last_name, gender, level,
  session_id, location, user_agent, ts, hour, day, week, month, year, weekday
FROM ({STAGED_PLAYS_WIDE_SQL}) w
"""

FILTER_NEXT_SONG_PLAYS_SQL = f"""
SELECT source_path AS path, line_no, user_id_text FROM ({CLASSIFIED_LOG_LINES_SQL}) c WHERE is_play
"""

STAGE_EVENTS_UNTYPED_SQL = f"""
SELECT source_path, line_no, song, artist, user_id_text AS user_id, first_name, last_name, gender,
  level, session_id, location, user_agent, ts_text AS ts
FROM ({STAGED_PLAYS_WIDE_SQL}) w
"""
