"""Incremental refresh of the stage tables in an output directory.

Each stored stage records a fingerprint of its dependencies: its input files, the build IDs of its
upstream stages, the relevant settings and the library version. A run reuses the stages whose
fingerprint still matches and rebuilds the rest, so recovering from a failure and handling a changed
input follow the same code path.

A stage also records metrics (``figures``): aggregates that Spark observes during the write. Checks
and reports that only need these metrics avoid a table scan.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame

from patronage import __version__
from patronage.errors import CheckFailed, log
from patronage.functions.columns import aliased_columns
from patronage.functions.frames import with_observation
from patronage.sources.editions import LedgerVersion, digest_of, list_files
from patronage.sources.store import StageStore


@dataclass(frozen=True)
class StageOutput:
    """A stage's metrics and a function that reads its table, as passed to validation checks."""

    figures: Mapping[str, Any]
    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class Stage:
    """A table definition. ``build`` takes the ``inputs`` tables, then ``figures_of`` metrics."""

    name: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    # Any other dependencies of the table, fingerprinted by their ``repr``.
    depends_on: object = None
    files: Sequence[str] = ()
    figures_of: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    # Named aggregates whose values must be JSON-serialisable. ``rows`` is always included.
    figures: Mapping[str, str | Column] = field(default_factory=dict)
    # Takes a ``StageOutput`` for this stage and each of ``checked_against``; raises to reject it.
    check: Callable[..., object] | None = None
    checked_against: Sequence[str] = ()
    # Additional files that ``build`` writes to the output directory.
    documents: Sequence[str] = ()
    # A ledger not backed by files, whose rows are the first argument to ``build``. Its digest is
    # stored separately from the fingerprint, so it is scanned for comparison only if everything
    # else is unchanged.
    given: LedgerVersion | None = None

    @property
    def needs(self) -> list[str]:
        """The upstream stages that must be stored before this one."""
        return [*self.inputs, *self.figures_of, *self.checked_against]

    @property
    def aggregates(self) -> dict[str, str | Column]:
        """All metric expressions by name, including the row count."""
        return {"rows": "count(*)", **self.figures}


class Refresh:
    """Refreshes the stages of one output directory. Stages must be given in topological order."""

    def __init__(self, store: StageStore, stages: Iterable[Stage]):
        self.store = store
        self.stages = {stage.name: stage for stage in stages}

    def run(self, targets: Iterable[str] | None = None) -> dict[str, bool]:
        """Refresh the targets (default: all) and their dependencies; return which were reused.

        Independent stages run concurrently. If a stage fails, those that do not depend on it
        still complete and can be reused by the next run.
        """
        return self._update(
            self._needed_for(self.stages if targets is None else targets)
        )

    def is_up_to_date(self, targets: Iterable[str]) -> bool:
        """Return whether the targets and all their dependencies can be reused."""
        stages = self._needed_for(targets)
        return all(
            self._is_current(stage, self._fingerprint(stage)) for stage in stages
        )

    def require(self, targets: Iterable[str]) -> None:
        """Raise if a target is missing. Stale or corrupt targets pass, and nothing is written."""
        store, missing = self.store, []
        for stage in map(self._stage, targets):
            documents_exist = [
                store.files.exists(store.path(name)) for name in stage.documents
            ]
            if not all(documents_exist or [store.commit(stage.name)]):
                missing.append(stage.name)
        if missing:
            raise CheckFailed(f"{store.root} lacks the stages {', '.join(missing)}")

    def require_unless_empty(self, targets: Sequence[str]) -> None:
        """Build the targets if the output directory is empty; otherwise ``require`` them."""
        if self.store.files.names_in(self.store.root):
            self.require(targets)
        else:
            self.run(targets)

    def figures(self, name: str) -> dict[str, Any]:
        """Return a stored stage's metrics, scanning the table only if another job wrote it."""
        agg_exprs = self._stage(name).aggregates
        recorded = self.store.notes(name).get("figures", {})
        if agg_exprs.keys() <= recorded.keys():
            return recorded
        return self.store.read(name).agg(*aliased_columns(**agg_exprs)).first().asDict()

    def rerun(self, name: str) -> DataFrame:
        """Rebuild one stage from its stored inputs. The next run refreshes downstream stages."""
        stage = self._stage(name)
        committed = filter(self.store.commit, stage.needs)
        if corrupt := [table for table in committed if not self.store.is_intact(table)]:
            raise CheckFailed(f"files are missing from the stages {', '.join(corrupt)}")
        return self._build(stage, self._fingerprint(stage))

    def _update(self, stages: list[Stage]) -> dict[str, bool]:
        futures: dict[str, Future] = {}

        def refresh_stage(stage: Stage) -> bool:
            for name in stage.needs:
                if name in futures:
                    futures[name].result()
            fingerprint = self._fingerprint(stage)
            reused = self._is_current(stage, fingerprint)
            if not reused:
                self._build(stage, fingerprint)
            log.info("stage %s %s", stage.name, "reused" if reused else "built")
            return reused

        with ThreadPoolExecutor(max(len(stages), 1)) as pool:
            for stage in stages:
                task = inheritable_thread_target(self.store.spark)(refresh_stage)
                futures[stage.name] = pool.submit(task, stage)
        return {name: future.result() for name, future in futures.items()}

    def _stage(self, name: str) -> Stage:
        if name not in self.stages:
            raise ValueError(
                f"no stage named {name}; the stages are {', '.join(self.stages)}"
            )
        return self.stages[name]

    def _needed_for(self, targets: Iterable[str]) -> list[Stage]:
        """Return the targets and their transitive dependencies in topological order."""
        required_names = {self._stage(name).name for name in targets}
        required_stages = []
        for stage in reversed(self.stages.values()):
            if stage.name in required_names:
                required_names.update(stage.needs)
                required_stages.append(stage)
        return required_stages[::-1]

    def _is_current(self, stage: Stage, fingerprint: str) -> bool:
        store = self.store
        metadata = self.store.notes(stage.name)
        return (
            metadata.get("fingerprint") == fingerprint
            and all(store.files.exists(store.path(name)) for name in stage.documents)
            and store.is_intact(stage.name)
            and (stage.given is None or metadata.get("given") == stage.given.digest)
        )

    def _build(self, stage: Stage, fingerprint: str) -> DataFrame:
        store = self.store
        build_info = {"fingerprint": fingerprint, "build": uuid.uuid4().hex}
        inputs = [*map(store.read, stage.inputs), *map(self.figures, stage.figures_of)]
        if stage.given:
            ledger_df, get_digest = stage.given.rows_and_digest()
            inputs = [ledger_df, *inputs]
        output_df, observation = with_observation(
            stage.build(*inputs), **stage.aggregates
        )

        def build_metadata() -> dict[str, Any]:
            return (
                build_info
                | {"figures": observation.get}
                | ({"given": get_digest()} if stage.given else {})
            )

        def validate(written_df: DataFrame) -> None:
            names = stage.checked_against
            upstream_outputs = (
                StageOutput(self.figures(name), partial(store.read, name))
                for name in names
            )
            stage.check(
                StageOutput(observation.get, lambda: written_df), *upstream_outputs
            )

        return store.write(
            stage.name,
            output_df,
            partition_by=stage.partition_by,
            notes=build_metadata,
            check=stage.check and validate,
        )

    def _fingerprint(self, stage: Stage) -> str:
        upstream_names = *stage.inputs, *stage.figures_of
        build_ids = [self.store.notes(name).get("build") for name in upstream_names]
        file_digests = [
            digest_of(list_files(self.store.spark, path, True)) for path in stage.files
        ]
        dependencies = (__version__, stage.depends_on, build_ids, file_digests)
        return hashlib.sha256(repr(dependencies).encode()).hexdigest()
