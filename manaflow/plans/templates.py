"""Resolving card requirement templates: which cards satisfy a template's search string.

A search string has alternatives separated by ``or``, each of them terms that
must all hold. Every distinct string becomes one Spark predicate, and all of
them are evaluated in a single scan of the cards, so no card is ever joined
with templates it does not satisfy.
"""

from __future__ import annotations

import functools
import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manaflow.functions.text import contains_ci

# Search strings brought to the driver; the template dictionary has a few hundred.
MOST_SEARCHES = 5_000

_TOKEN = re.compile(r'\s*(o:"[^"]*"|[^\s"]+)(?=\s|$)', re.IGNORECASE)

# Term pattern -> predicate on a staged primary card, given the matched value.
_TERMS = [
    (r"t:(.+)", lambda word: contains_ci(F.col("type_line"), word)),
    (r'o:"(.*)"', lambda text: contains_ci(F.col("oracle_text"), text)),
    (r"mv<=(\d+(?:\.\d+)?)", lambda n: F.col("cmc") <= float(n)),
    (r"pow>=(\d+)", lambda n: F.when(F.col("power").rlike("^[0-9]+$"), F.expr("try_cast(power AS decimal(38,0))") >= F.lit(n).cast("decimal(38,0)"))),
    (r"kw:(.+)", lambda word: F.exists("keywords", lambda k: F.lower(k) == word.lower())),
    (r"id<=([a-z]+)", lambda letters: F.translate(F.upper("color_identity"), letters.upper(), "") == ""),
]


def term_predicate(term: str) -> Column | None:
    """The predicate of one term, or None if it is not understood."""
    for pattern, build in _TERMS:
        found = re.fullmatch(pattern, term, re.IGNORECASE | re.DOTALL)
        if found:
            return build(found[1])
    return None


def search_predicate(search: str) -> Column | None:
    """The predicate of a whole search string, or None if any part of it is not understood."""
    tokens, end = [], 0
    text = search.strip()
    while end < len(text):
        token = _TOKEN.match(text, end)
        if not token:
            return None
        tokens.append(token[1])
        end = token.end()
    alternatives: list[list[Column | None]] = [[]]
    for token in tokens:
        if token.lower() == "or":
            alternatives.append([])
        else:
            alternatives[-1].append(term_predicate(token))
    if any(not terms or any(t is None for t in terms) for terms in alternatives):
        return None
    holds = [functools.reduce(operator.and_, [F.coalesce(t, F.lit(False)) for t in terms]) for terms in alternatives]
    return functools.reduce(operator.or_, holds)


def cards_matching_templates(staged_templates: DataFrame, staged_primary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(template_id, oracle_id, card_name) of every card that satisfies a template, and the templates left out.

    The second frame (template_id, scryfall_query, reason) lists templates
    whose search string is ``missing`` or ``not understood``. Case never
    matters, and a null card value fails its term.
    """
    wanted = staged_templates.select("template_id", "scryfall_query")
    found = wanted.select("scryfall_query").filter("trim(scryfall_query) <> ''").distinct().limit(MOST_SEARCHES + 1).collect()
    if len(found) > MOST_SEARCHES:
        raise ValueError(f"more than {MOST_SEARCHES} different search strings")
    predicates = {row[0]: search_predicate(row[0]) for row in found}
    known = {search: predicate for search, predicate in predicates.items() if predicate is not None}
    reason = F.when(F.coalesce(F.trim("scryfall_query"), F.lit("")) == "", "missing").when(
        ~F.col("scryfall_query").isin(list(known)), "not understood")
    left_out = wanted.select("*", reason.alias("reason")).filter("reason is not null")
    # One flag per search string, then only the strings that hold.
    hits = F.array_compact(F.array(*[F.when(predicate, F.lit(search)) for search, predicate in known.items()]).cast("array<string>"))
    matched = staged_primary.select("oracle_id", "card_name", F.explode(hits).alias("scryfall_query"))
    return matched.join(wanted, "scryfall_query").select("template_id", "oracle_id", "card_name"), left_out
