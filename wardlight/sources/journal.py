"""A commit log that updates a small JSON document atomically, with one new file per version."""

from typing import Any

from wardlight.sources.files import Location


def _binary_search_path(version: int) -> set[int]:
    """Return the versions whose files the binary search needs in order to reach ``version``."""
    bits = range(version.bit_length())
    return {1 << bit for bit in bits} | {version >> bit << bit for bit in bits}


class CommitLog:
    """Versions start at 1. The latest is found by binary search, avoiding a directory listing."""

    def __init__(self, folder: Location):
        self._folder = folder

    def _file(self, version: int) -> Location:
        return self._folder / f"{version}.json"

    def read(self) -> tuple[int, Any]:
        """Return the latest version number and its document, or ``(0, None)`` if there is none."""
        num_bits = version = 0
        while self._file(1 << num_bits).exists():
            version, num_bits = 1 << num_bits, num_bits + 1
        for bit in reversed(range(num_bits - 1)):
            if self._file(version | 1 << bit).exists():
                version |= 1 << bit
        return version, self._file(version).read_json() if version else None

    def write(self, base_version: int, document: Any) -> list[Location]:
        """Commit version ``base_version + 1``. Fails if another writer has already committed it.

        Returns the files of the earlier versions that are no longer needed.
        """
        self._file(base_version + 1).publish_json(document)
        return [
            self._file(version)
            for version in _binary_search_path(base_version)
            - _binary_search_path(base_version + 1)
        ]
