"""Task-level readers and writers for the binary files of a token store.

``shards/N.ids``  raw little-endian token ids, with documents concatenated.
``index/N.mph``   an 8-byte length prefix, the serialised perfect hash function of that length, and one
                  ``INDEX_RECORD_DTYPE`` record per slot.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs

from zonecast.llm.perfect_hash import PerfectHash

# Offset and length are in tokens. The fingerprint rejects unknown keys that hash to a stored key's slot.
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<u4")]
)
_LENGTH_BYTES = 8


def shard_path(root: str, shard: int) -> str:
    return f"{root}/shards/{shard:06d}.ids"


def index_path(root: str, partition_id: int) -> str:
    return f"{root}/index/{partition_id:06d}.mph"


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write. Attempts of the same task write identical bytes; the first commit wins."""
    file_system, path = fs.FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        if not file_system.get_file_info(path).is_file:
            file_system.move(temp_path, path)
    finally:
        if file_system.get_file_info(temp_path).is_file:
            file_system.delete_file(temp_path)


def write_index(uri: str, keys: np.ndarray, locations: pa.Table) -> None:
    """Write an index file with each key's ``shard``, ``offset`` and ``length`` in its perfect hash slot."""
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    records = np.empty(len(keys), INDEX_RECORD_DTYPE)
    records["fingerprint"][slots] = keys[:, 1]
    for name in ("shard", "offset", "length"):
        records[name][slots] = locations[name].to_numpy()
    header = perfect_hash.to_bytes()
    with new_file(uri) as stream:
        stream.write(
            len(header).to_bytes(_LENGTH_BYTES, "little") + header + records.tobytes()
        )


class IndexPartition:
    """Reader for a single index file. Only the hash function is held in memory."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        with open_file(uri) as file:
            header_length = int.from_bytes(file.read(_LENGTH_BYTES), "little")
            self._function = PerfectHash.from_bytes(file.read(header_length))
        self._records_at = _LENGTH_BYTES + header_length

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in a single read and return the input indices and records of those found."""
        slots = self._function.slots(keys)
        candidates = np.flatnonzero(slots >= 0)
        if not len(candidates):
            return candidates, np.empty(0, INDEX_RECORD_DTYPE)
        min_slot = slots[candidates].min()
        max_slot = slots[candidates].max()
        with open_file(self.uri) as file:
            content = file.read_at(
                (max_slot - min_slot + 1) * INDEX_RECORD_DTYPE.itemsize,
                self._records_at + min_slot * INDEX_RECORD_DTYPE.itemsize,
            )
        records = np.frombuffer(content, INDEX_RECORD_DTYPE)[
            slots[candidates] - min_slot
        ]
        is_match = records["fingerprint"] == keys[candidates, 1]
        return candidates[is_match], records[is_match]


def read_token_ids(
    uri: str, token_dtype: np.dtype, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the concatenated token ids of documents in one shard. Adjacent ranges are coalesced into one read."""
    ends = offsets + lengths
    gaps = np.flatnonzero(offsets[1:] != ends[:-1])
    ranges = zip(
        offsets[[0, *gaps + 1]].tolist(), ends[[*gaps, -1]].tolist(), strict=True
    )
    with open_file(uri) as file:
        content = b"".join(
            file.read_at(
                (end - start) * token_dtype.itemsize, start * token_dtype.itemsize
            )
            for start, end in ranges
        )
    if len(content) != lengths.sum() * token_dtype.itemsize:
        raise OSError(f"{uri} is shorter than its index says")
    return np.frombuffer(content, token_dtype)
