"""A write-ahead journal for exactly-once writes, even if the application crashes at any point.

Rows are staged next to the table, then a small intent file is written, and only then is the table modified. A crash
before the intent is recorded leaves the table unchanged; after that point, the next writer completes the write.

    _<table>.journal/entries/write-<random>/rows, intent.json
    _<table>.journal/done/<token>
"""

from collections.abc import Callable
from typing import Any

from flagfall.sources.storage import Location, OwnedFolder

# Applies staged rows to the table, given the staging directory and the entry's details. Must be idempotent.
ApplyCallback = Callable[[Location, Any], None]


class Journal:
    """The write-ahead journal for the table at ``table_location``."""

    def __init__(self, table_location: Location):
        self.root = table_location.parent / f"_{table_location.name}.journal"

    def write(
        self,
        stage: Callable[[str], None],
        apply: ApplyCallback,
        details: Any,
        token: str | None = None,
    ) -> None:
        """Call ``stage`` with a staging path, then ``apply`` the rows. No-op if ``token`` is already committed."""
        if token and (self.root / "done" / token).exists():
            return
        entry = OwnedFolder(self.root / "entries", "write")
        try:
            stage(str(entry / "rows"))
        except Exception:
            entry.remove()
            raise
        intent = {"token": token or entry.name, "details": details}
        (entry / "intent.json").write_json(intent)
        self._finish(entry, intent, apply)
        entry.remove()

    def recover(self, apply: ApplyCallback) -> None:
        """Replay writes interrupted after recording their intent. Their directories are left for manual cleanup."""
        for entry, intent in self._declared():
            self._finish(entry, intent, apply)

    def unfinished(self, details: Any) -> Location | None:
        """Return the staging directory of a recorded but uncommitted write that matches ``details``, if any."""
        for entry, intent in self._declared():
            if (
                intent["details"] == details
                and not (self.root / "done" / intent["token"]).exists()
            ):
                return entry / "rows"
        return None

    def _declared(self) -> list[tuple[Location, dict[str, Any]]]:
        intent_files = [
            (entry, entry / "intent.json")
            for entry in (self.root / "entries").children()
        ]
        return [
            (entry, intent_file.read_json())
            for entry, intent_file in intent_files
            if intent_file.exists()
        ]

    def _finish(
        self, entry: Location, intent: dict[str, Any], apply: ApplyCallback
    ) -> None:
        commit_marker = self.root / "done" / intent["token"]
        if not commit_marker.exists():
            apply(entry / "rows", intent["details"])
            commit_marker.write_json(intent)
