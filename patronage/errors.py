"""Exceptions raised by jobs, and shared reporting of data quality findings."""

import logging
from collections.abc import Sequence

log = logging.getLogger("patronage")


class SchemaError(ValueError):
    """An input column is missing or has the wrong type."""


class CheckFailed(RuntimeError):
    """The data failed an enforced validation check."""


def report_findings(findings: Sequence[str], strict: bool) -> None:
    """Log each finding as a warning, or raise ``CheckFailed`` with all of them in strict mode."""
    if strict and findings:
        raise CheckFailed("; ".join(findings))
    for finding in findings:
        log.warning(finding)
