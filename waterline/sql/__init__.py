"""Independent SQL statements of what some jobs compute, used to test the jobs.

Each ``<name>.sql`` file is plain SQL over the input tables registered as
views under their own names. ``statement(name)`` returns its text, with
``{{other}}`` replaced by the statement ``other`` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The statement text; ``{{other}}`` stands for another statement as a subquery."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + statement(m.group(1)) + ")", text)


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
