"""The models and checks that make up a build. Extend the standard project to add your own."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from millwright.models.catalog import BUILD_STEPS, Model
from millwright.quality.checks import Check, key_checks
from millwright.quality.suite import ALL_CHECKS
from millwright.schema.declaration import TableSpec


@dataclass(frozen=True)
class Project:
    """Models grouped into ``steps``, plus ``checks`` on any table. A step reads only staging and earlier steps."""

    steps: tuple[tuple[Model, ...], ...]
    checks: tuple[Check, ...]

    @property
    def models(self) -> dict[str, Model]:
        return {model.name: model for step in self.steps for model in step}

    @property
    def source_checks(self) -> list[Check]:
        """The checks on staging tables, which gate their downstream models."""
        return [check for check in self.checks if check.table not in self.models]

    def staging_sources(self, name: str) -> set[str]:
        """Return the staging tables that a model depends on, directly or transitively."""
        if name not in self.models:
            return {name}
        return set().union(*map(self.staging_sources, self.models[name].inputs))

    def extended(self, *models: Model, checks: Iterable[Check] = ()) -> Project:
        """Return a copy with extra ``checks`` and a final step of ``models``, which must not depend on each other."""
        return Project((*self.steps, models), (*self.checks, *checks))

    def with_model(self, model: Model) -> Project:
        """Return a copy in which ``model`` replaces the existing model of the same name."""
        steps = (
            tuple(
                model if existing.name == model.name else existing for existing in step
            )
            for step in self.steps
        )
        return Project(tuple(steps), self.checks)

    def with_sources(self, tables: Iterable[TableSpec]) -> Project:
        """Return a copy with any missing primary and foreign key checks added for the given staging tables."""
        declared_checks = (check for table in tables for check in key_checks(table))
        return Project(
            self.steps, tuple(dict.fromkeys((*self.checks, *declared_checks)))
        )


STANDARD_PROJECT = Project(BUILD_STEPS, ALL_CHECKS)
