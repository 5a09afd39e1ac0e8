"""Locations and file formats of job inputs and outputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Per-format defaults for a lossless round trip. An endpoint's own options take precedence.
_READ_OPTIONS = {"json": {"mode": "FAILFAST"}}
_WRITE_OPTIONS = {"json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}}

RENAME, MARKER = "rename", "marker"


@dataclass(frozen=True)
class Endpoint:
    """A path with a Spark file format and options. `endpoint / "name"` returns the endpoint of a subfolder.

    `commit` selects the commit protocol: `rename`, or `marker` for storage without atomic folder renames.
    A table's readers and writers must use the same protocol.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    commit: str = RENAME

    def __post_init__(self):
        if self.commit not in (RENAME, MARKER):
            raise ValueError(f"commit is {RENAME} or {MARKER}, not {self.commit}")

    @classmethod
    def of(cls, location: "Place") -> "Endpoint":
        """Convert a Parquet folder path or a mapping of fields to an endpoint. Endpoints are returned unchanged."""
        if isinstance(location, Mapping):
            return cls(**location)
        return location if isinstance(location, cls) else cls(str(location))

    def __truediv__(self, name: str) -> "Endpoint":
        return self.at(f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def at(self, path: str) -> "Endpoint":
        return replace(self, path=path)

    def parquet_at(self, path: str) -> "Endpoint":
        """Return a Parquet endpoint with the same commit protocol, for a job's internal data."""
        return Endpoint(path, commit=self.commit)

    @property
    def by_marker(self) -> bool:
        return self.commit == MARKER

    @property
    def read_options(self) -> dict[str, str]:
        return {**_READ_OPTIONS.get(self.format, {}), **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        return {**_WRITE_OPTIONS.get(self.format, {}), **self.options}


Place = str | Endpoint | Mapping
