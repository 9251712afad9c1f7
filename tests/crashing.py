"""Simulate a crash by modifying the logs of a stopped streaming query."""

from pathlib import Path


def remove_last_log_entry(log_dir: Path) -> None:
    """Remove the latest entry from a checkpoint or sink log so that its batch is replayed."""
    latest = max(
        (entry for entry in log_dir.iterdir() if entry.name.isdigit()),
        key=lambda entry: int(entry.name),
    )
    latest.unlink()
    (log_dir / f".{latest.name}.crc").unlink(missing_ok=True)
