"""Sanitization of column names that are derived from data."""

from collections.abc import Iterable


def column_names(raw_names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Return valid, unique column names, changing ``raw_names`` as little as possible.

    Spark column names are case-insensitive, so a name that collides with an earlier one or with
    ``taken``, ignoring case, gets underscores appended.
    """
    used, names = {name.lower() for name in taken}, []
    for name in raw_names:
        name = name.replace("`", "_") or "_"
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names
