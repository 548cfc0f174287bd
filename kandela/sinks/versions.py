"""Which folders make up a table: a short list that is replaced in one step.

A writer fills a folder of its own and then publishes a list that names it.  Readers
take the newest list, so they see either all of a write or nothing of it, and a
write that fails midway leaves the table as it was.  Folders that no list names any
more stay on disk for readers that began earlier; nothing here removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from kandela.workspace import hadoop_path, remove

#: Lists that a writer leaves behind its newest one, for readers about to open them.
_SPARE_LISTS = 5


class FolderList:
    """The live folders below ``path``.  Without a list yet, all that are there count."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._published: list[int] = []

    def _list_path(self, version: int) -> str:
        return f"{self.path}/_live/{version:012d}.json"

    def _names(self, spark: SparkSession, path: str) -> list[str]:
        files, found = hadoop_path(spark, path)
        names = [status.getPath().getName() for status in files.listStatus(found)] if files.exists(found) else []
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def current(self, spark: SparkSession) -> tuple[int, list[str]]:
        """The newest list's number and folders; number 0 stands for no list."""
        lists = self._names(spark, f"{self.path}/_live")
        if not lists:
            return 0, self._names(spark, self.path)
        files, found = hadoop_path(spark, f"{self.path}/_live/{lists[-1]}")
        stream = files.open(found)
        try:
            return int(lists[-1].split(".")[0]), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def change(self, spark: SparkSession, edit: Callable[[list[str]], list[str]]) -> None:
        """Publish the edited list; if another writer was faster, edit that one's list instead."""
        while True:
            version, names = self.current(spark)
            if self._publish(spark, version + 1, edit(names)):
                break
        self._published.append(version + 1)
        while len(self._published) > _SPARE_LISTS:
            remove(spark, self._list_path(self._published.pop(0)))

    def _publish(self, spark: SparkSession, version: int, names: list[str]) -> bool:
        files, draft = hadoop_path(spark, f"{self.path}/_live/.{uuid.uuid4().hex}")
        _, final = hadoop_path(spark, self._list_path(version))
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(names).encode()))
        out.close()
        if not files.exists(final) and files.rename(draft, final):
            return True
        files.delete(draft, False)
        return False
