"""Schemas and directory layouts of the two JSON input datasets."""

from collections.abc import Mapping
from dataclasses import dataclass

# Schema of a catalog record: one song and its artist.
SONG_FIELDS = {
    "artist_id": "string",
    "artist_latitude": "float",
    "artist_location": "string",
    "artist_longitude": "float",
    "artist_name": "string",
    "duration": "float",
    "num_songs": "int",
    "song_id": "string",
    "title": "string",
    "year": "int",
}

# Schema of an activity log record: one app event.
LOG_FIELDS = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "int",
    "lastName": "string",
    "length": "float",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "float",
    "sessionId": "int",
    "song": "string",
    "status": "int",
    "ts": "string",
    "userAgent": "string",
    "userId": "string",
}


@dataclass(frozen=True)
class Dataset:
    """A JSON Lines dataset, stored by default `depth` directories below `<input root>/<name>`.

    `many_files` marks a dataset whose read time is dominated by opening files, not parsing them.
    """

    name: str
    fields: Mapping[str, str]
    depth: int
    many_files: bool = False

    @property
    def layout(self) -> str:
        """The glob pattern that matches files in the default layout."""
        return f"{self.name}/{'*/' * self.depth}*.json"

    def pattern(self, recursive: bool = False) -> str:
        """Return a regex for file paths in the default layout, or at any depth if `recursive`."""
        depth_quantifier = "*" if recursive else f"{{{self.depth}}}"
        return rf"{self.name}/(?:[^/]+/){depth_quantifier}[^/]*\.json"


SONG_FILES = Dataset("song_data", SONG_FIELDS, depth=3, many_files=True)
LOG_FILES = Dataset("log_data", LOG_FIELDS, depth=0)
DATASETS = (SONG_FILES, LOG_FILES)
