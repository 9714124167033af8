"""A hand-made song catalog and listening log, written as real file trees.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import os

SONG_FILES = {
    "A/A/s1.json": '{"song_id":"S1","title":"North","artist_id":"A1","artist_name":"Mira Vale","artist_location":"Oslo","artist_latitude":59.913865,"artist_longitude":10.75225,"year":2004,"duration":201.123455,"num_songs":1}',
    "A/B/s2.json": '{"song_id":"S2","title":"Tide","artist_id":"A1","artist_name":"Mira Vale Trio","artist_location":"Bergen","artist_latitude":null,"artist_longitude":null,"year":0,"duration":180.5,"num_songs":1}',
    "B/s3.json": '{"song_id":"S3","title":"Echo","artist_id":"A2","artist_name":"Zero Point","artist_location":"","artist_latitude":0.0,"artist_longitude":0.0,"year":1999,"duration":99.0,"num_songs":1}',
    "B/s4.json": '{"song_id":"S4","title":"Echo","artist_id":"A2","artist_name":"Zero Point","artist_location":"Quito","artist_latitude":-0.18065,"artist_longitude":-78.46783,"year":2001,"duration":105.25,"num_songs":1}',
    "C/s5.json": '{"song_id":"S1","title":"North (Live)","artist_id":"A1","artist_name":"Mira Vale","artist_location":"Oslo","artist_latitude":null,"artist_longitude":null,"year":2010,"duration":240.0,"num_songs":1}',
    # Files a load must not read: not .json, and an underscore name.
    "C/notes.txt": "not a song",
    "C/_x.json": '{"song_id":"S9"}',
}

EVENT_LINES = [
    '{"userId":"7","page":"NextSong","ts":1541106106500,"song":"North","artist":"Mira Vale","firstName":"Ari","lastName":"Lund","gender":"F","level":"free","sessionId":10,"location":"X","userAgent":"\\"Agent/1\\""}',
    '{"userId":"7","page":"NextSong","ts":1541106107500,"song":"Tide","artist":"Mira Vale Trio","firstName":"Ari","lastName":"Lund","gender":"F","level":"paid","sessionId":10,"location":"X","userAgent":"Agent/1"}',
    '{"userId":"7","page":"Home","ts":1541106200000,"level":"free"}',
    '{"userId":"","page":"NextSong","ts":1541106300000}',
    '{"userId":"8","page":"NextSong","ts":1541289599600,"song":"Echo","artist":"Zero Point","firstName":"Bo","lastName":"","gender":"M","level":"free","sessionId":0,"location":"Y","userAgent":"Agent/2"}',
    '{"userId":"0","page":"NextSong","ts":1546214400000,"song":"north","artist":"Mira Vale","firstName":"Cy","lastName":"Roy","gender":null,"level":"free","sessionId":12,"location":"Z","userAgent":"Agent/3"}',
    '{"userId":0,"page":"NextSong","ts":1546214500000}',
    '{"userId":9,"page":"NextSong","ts":1541106106400,"song":"North (Live)","artist":"Mira Vale","firstName":"Di","lastName":"Sol","gender":"F","level":"paid","sessionId":13,"location":"X","userAgent":"\\"\\""}',
]


def write_tree(root: str, files: dict[str, str]) -> str:
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
    return root


def write_golden(base: str) -> tuple[str, str]:
    """Write the catalog under ``base/song_data`` and the log under ``base/log_data``."""
    songs = write_tree(os.path.join(base, "song_data"), SONG_FILES)
    logs = write_tree(os.path.join(base, "log_data"),
                      {"2018/11/events.json": "\n".join(EVENT_LINES) + "\n"})
    return songs, logs


def song_rows(files: dict[str, str] | None = None) -> list[tuple[str, str]]:
    return sorted((files or SONG_FILES).items())


def line_rows(lines: list[str], path: str = "log_data/2018/11/2018-11-01-events-00.json"):
    return [(path, i + 1, line) for i, line in enumerate(lines)]
