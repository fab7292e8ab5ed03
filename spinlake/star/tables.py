"""Schemas and partition layouts for the five star schema tables."""

from spinlake.storage.lake import Table

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "float",
    },
    folders=("year", "artist_id"),
    many_folders=True,
)

SONG_VALUES = tuple(name for name in SONGS.columns if name != "song_id")

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "float",
        "longitude": "float",
    },
)

USERS = Table(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    folders=("last_name",),
    many_folders=True,
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    folders=("year", "month"),
)

# Session IDs are stored with the integer width of the initial load and always read as bigint.
SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
)

STAR_TABLES = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)

# For lakes whose readers don't need per-artist partitions, which hold only a few songs each.
COMPACT_LAYOUTS = {SONGS.name: ("year",)}
