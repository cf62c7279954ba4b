"""Matching of people's and products' names.

Two names match when they are equal after Unicode case folding and removal of
accents.  Everything else counts: blanks, width, ligatures such as \u00e6, and
characters without width.  Reports show the binary (UTF-8 byte order) smallest
spelling of a group.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCENTS = "\u0300-\u036f"


@lru_cache(maxsize=1)
def folded_letters() -> dict[str, str]:
    """Every character that case folding or removal of accents changes, and what it becomes."""
    changed = {}
    for c in map(chr, range(sys.maxunicode + 1)):
        folded = c.casefold()
        apart = unicodedata.normalize("NFD", folded)
        plain = re.sub(f"[{ACCENTS}]", "", apart)
        new = folded if plain == apart else unicodedata.normalize("NFC", plain)
        if new != c and new:
            changed[c] = new
    return changed


def name_key(col: Column | str) -> Column:
    """The name as it is compared, for grouping and joining."""
    name = F.col(col) if isinstance(col, str) else col
    letters = folded_letters()
    single = {c: new for c, new in letters.items() if len(new) == 1 and ord(c) < 1 << 16}
    longer = {c: new for c, new in letters.items() if len(new) > 1}
    spellings = F.create_map(*[F.lit(text) for pair in longer.items() for text in pair])
    spelled = F.array_join(F.transform(F.split(name, ""), lambda c: F.coalesce(F.element_at(spellings, c), c)), "")
    full = F.when(name.rlike(f"[{''.join(longer)}]"), spelled).otherwise(name)
    full = F.regexp_replace(F.translate(full, "".join(single), "".join(single.values())), f"[{ACCENTS}]", "")
    # Most names have only ASCII letters, which folding merely turns into lower case.
    return F.when(F.octet_length(name) == F.length(name), F.lower(name)).otherwise(full)
