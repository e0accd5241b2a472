"""A crash-safe commit protocol for adding and replacing files in a table directory.

New files are written once, in their final layout, to a staging directory inside the table. A
manifest (``plan.json``) then lists them along with the files they replace. Publishing only moves
files, and the next writer completes any interrupted commit.
"""

import json
from collections import OrderedDict, defaultdict
from collections.abc import Callable, Collection, Iterable
from posixpath import dirname

from pyspark.sql import DataFrameWriter

from tidemill.scratch import ScratchDir
from tidemill.sources.batches import BatchCommitLog
from tidemill.sources.locations import Location

_MAX_TRACKED_FILES = 100_000


def top_folder(path: str) -> str:
    """Return the top-level directory of a table-relative path, usually a date partition."""
    return path.partition("/")[0]


class Committer:
    """Commits files to a table directory, assuming a single writer.

    A replaced file is deleted if this instance wrote it. Otherwise it is moved to the ``replaced``
    directory, which readers ignore and the table's owner is responsible for cleaning up.
    """

    def __init__(self, table: Location, file_pattern: str) -> None:
        self.batches = BatchCommitLog(table)
        self.staged = table / "_staged"
        self.replaced = table / "_replaced"
        self._table = table
        self._file_pattern = file_pattern
        self._own_files: OrderedDict[str, None] = OrderedDict()

    def recover(self) -> None:
        """Complete any commit that was interrupted after its manifest was written."""
        for name in self.staged.names():
            if (self.staged / name / "plan.json").exists():
                self._publish(self.staged / name)

    def commit(
        self,
        writer: DataFrameWriter,
        batch_id: str,
        old_files: Collection[str] = (),
        validate: Callable[[list[str]], None] | None = None,
    ) -> None:
        """Stage and commit a batch, replacing ``old_files``.

        ``validate`` is called with the staged files and may raise to abort the commit.
        """
        staging_dir = ScratchDir(self.staged, batch_id)
        try:
            staging_writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            staging_writer.parquet((staging_dir / "rows").path)
            new_files = (staging_dir / "rows").glob(self._file_pattern)
            if validate:
                validate(new_files)
        except Exception:
            staging_dir.remove(staging_dir.location)
            raise
        manifest = {"batch_id": batch_id, "new": new_files, "old": sorted(old_files)}
        (staging_dir / "plan.json").write_text(json.dumps(manifest))
        self._publish(staging_dir.location)
        staging_dir.remove(staging_dir.location)
        self._own_files.update(dict.fromkeys(new_files))
        while len(self._own_files) > _MAX_TRACKED_FILES:
            self._own_files.popitem(last=False)

    def _publish(self, staging_dir: Location) -> None:
        manifest = json.loads((staging_dir / "plan.json").read_text())
        if self.batches.is_finished(manifest["batch_id"]):
            return
        data_dir = staging_dir / "rows"
        for directory in set(data_dir.names()) - set(self._table.names()):
            (data_dir / directory).move_to(self._table / directory)
        old_files = _group_by_directory(manifest["old"])
        staged_files = _group_by_directory(data_dir.glob(self._file_pattern))
        for partition in sorted(old_files.keys() | staged_files.keys()):
            for file in old_files[partition]:
                self._retire(file, manifest["batch_id"])
            if staged_files[partition] and not (self._table / partition).exists():
                (data_dir / partition).move_to(self._table / partition)
                continue
            for file in staged_files[partition]:
                (data_dir / file).move_to(self._table / file)
        self.batches.finish(manifest["batch_id"], set(map(top_folder, manifest["new"])))

    def _retire(self, file: str, batch_id: str) -> None:
        old_file = self._table / file
        if file in self._own_files:
            del self._own_files[file]
            old_file.file_system.delete(old_file.hadoop_path, False)
        elif old_file.exists():
            (self.replaced / batch_id).make_folder()
            old_file.move_to(self.replaced / batch_id / file.replace("/", ","))


def _group_by_directory(files: Iterable[str]) -> dict[str, list[str]]:
    files_by_dir = defaultdict(list)
    for file in files:
        files_by_dir[dirname(file)].append(file)
    return files_by_dir
