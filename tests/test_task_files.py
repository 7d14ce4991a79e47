"""Tests for atomic file writes from tasks with failed or concurrent attempts."""

import pytest

from tillworks.sources.task_files import create_file


def read_folder_contents(directory) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in directory.iterdir()}


def test_failed_attempt_preserves_existing_file_and_removes_temp_file(tmp_path):
    with create_file(f"file:{tmp_path}/part") as file:
        file.write(b"whole")
    with pytest.raises(RuntimeError), create_file(f"file:{tmp_path}/part") as file:
        file.write(b"ha")
        raise RuntimeError
    assert read_folder_contents(tmp_path) == {"part": b"whole"}


def test_concurrent_attempts_do_not_interleave_writes(tmp_path):
    with create_file(f"file:{tmp_path}/part") as slow_writer:
        slow_writer.write(b"slow ")
        with create_file(f"file:{tmp_path}/part") as fast_writer:
            fast_writer.write(b"a faster attempt")
        slow_writer.write(b"attempt")
    assert read_folder_contents(tmp_path) == {"part": b"slow attempt"}
