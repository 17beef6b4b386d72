"""Fault injection for streaming recovery tests."""

from pathlib import Path


def delete_checkpoint_commit(checkpoint: Path, batch_id: int) -> None:
    """Delete a batch's commit file to simulate a crash between writing and committing the batch."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint / "commits" / name).unlink()
