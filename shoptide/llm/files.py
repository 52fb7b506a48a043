"""Files in shared storage as tasks see them: any URI that pyarrow has a file system for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_random_access(uri: str) -> pa.NativeFile:
    store, path = FileSystem.from_uri(uri)
    return store.open_input_file(path)


@contextmanager
def published_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and rename it when it is whole.

    A task that is lost half-way leaves nothing that a reader would find, and a second attempt
    takes the place of the first.
    """
    store, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    store.create_dir(folder)
    with store.open_output_stream(draft, compression=None) as stream:
        yield stream
    store.move(draft, path)
