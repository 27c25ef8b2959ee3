"""Compile free-form dashboard search queries into Spark filter conditions on documents.

    or_expr     = and_expr { "OR" and_expr }
    and_expr    = unary_expr { ["AND"] unary_expr }
    unary_expr  = { "NOT" } ( "(" or_expr ")" | [ field ":" ] clause )
    clause      = '"' phrase '"' | "[" low " TO " high "]" | term

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A phrase
matches a value that contains its words consecutively. A term is treated as a phrase unless it
contains `*` or `?`, in which case it must match the whole value or one whole word. A range compares
the whole value by code point, and `*` means unbounded. Null and empty values never match. Other
syntax that a search service might accept, such as `~`, `^`, `&&` or a leading `-`, is rejected.
"""

import re
import string
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.operators.documents import ALL_FIELDS
from dealtape.operators.frames import with_columns_evaluated_once

# Maximum number of searches evaluated in a single scan of the documents.
SEARCHES_PER_PASS = 200

AND, OR, NOT = "AND", "OR", "NOT"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD_SEPARATOR_PATTERN = r"[\x00-/:-@\[-`{-\x7f]+"
_TOKEN_PATTERN = re.compile(
    r"""[\x00-\x20]*(?:
        (?P<bracket>[()])
      | (?:(?P<field>[A-Za-z0-9]+):)?
        (?: "(?P<phrase>[^"]*)"
          | \[(?P<low>[^\x00-\x20\[\]]+)\ TO\ (?P<high>[^\x00-\x20\[\]]+)\]
          | (?![-+!])(?P<term>[^\x00-\x20()\[\]{}":^~\\]+)
        )(?=[\x00-\x20()]|\Z)
    )[\x00-\x20]*""",
    re.VERBOSE,
)


@dataclass(frozen=True)
class PhraseClause:
    field: str | None
    words: tuple[str, ...]

    @property
    def clue(self) -> str:
        return f" {' '.join(self.words)} "

    def fits(self, field: Column) -> Column:
        return field["words"].contains(self.clue)


@dataclass(frozen=True)
class WildcardClause:
    field: str | None
    pattern: str

    @property
    def clue(self) -> str:
        return max(re.split(_WORD_SEPARATOR_PATTERN, self.pattern), key=len)

    def _regex(self, any_char: str) -> str:
        """Convert the pattern to a regex, using atomic groups to avoid backtracking on many `*`s."""
        segments = (
            any_char.join(map(re.escape, segment.split("?")))
            for segment in self.pattern.split("*")
        )
        first, *rest = segments
        middle = "".join(f"(?>{any_char}*?{segment})" for segment in rest[:-1])
        return f"{first}{middle}{any_char}*{rest[-1]}" if rest else first

    def fits(self, field: Column) -> Column:
        full_match = field["folded"].rlike(rf"(?s)\A(?=.){self._regex('.')}\z")
        return full_match | field["words"].rlike(f" (?=[^ ]){self._regex('[^ ]')} ")


@dataclass(frozen=True)
class RangeClause:
    field: str | None
    low: str
    high: str
    clue = ""

    def fits(self, field: Column) -> Column:
        value = field["value"]
        meets_lower_bound = value != "" if self.low == "*" else value >= self.low
        return (
            meets_lower_bound
            if self.high == "*"
            else meets_lower_bound & (value <= self.high)
        )


Clause = PhraseClause | WildcardClause | RangeClause
# A parse tree node: either a leaf clause or an (operator, operands) tuple.
SearchTree = Clause | tuple[str, tuple]


def _tokenize(text: str) -> Iterator[str | Clause]:
    pos = 0
    while pos < len(text):
        if not (token := _TOKEN_PATTERN.match(text, pos)):
            raise ValueError(f"can't read {text[pos:]!r}")
        pos = token.end()
        field = token["field"]
        term = token["term"]
        if token["bracket"] or field is None and term in (AND, OR, NOT):
            yield token["bracket"] or term
        elif token["low"]:
            yield RangeClause(field, token["low"], token["high"])
        elif term and ("*" in term or "?" in term):
            yield WildcardClause(field, term.translate(_TO_LOWER))
        else:
            lowercased = (term or token["phrase"]).translate(_TO_LOWER)
            if not (
                words := tuple(
                    filter(None, re.split(_WORD_SEPARATOR_PATTERN, lowercased))
                )
            ):
                raise ValueError(f"{token[0].strip()!r} has no word to look for")
            yield PhraseClause(field, words)


def parse_search(text: str | None) -> SearchTree:
    """Parse a search query into a tree. Raises ValueError with the reason if it is invalid."""
    tokens = deque([*_tokenize(text or ""), None])

    def consume(expected: str | None) -> bool:
        return tokens[0] == expected and tokens.popleft() == expected

    def parse_unary() -> SearchTree:
        negated = False
        while consume(NOT):
            negated = not negated
        if consume("("):
            node = parse_expression(terminator=")")
        elif not isinstance(node := tokens.popleft(), Clause):
            raise ValueError(f"a term is missing before {node or 'the end'}")
        return (NOT, (node,)) if negated else node

    def parse_expression(terminator: str | None) -> SearchTree:
        alternatives = [[parse_unary()]]
        while not consume(terminator):
            if tokens[0] in (")", None):
                raise ValueError("the parentheses don't match")
            if consume(OR):
                alternatives.append([])
            else:
                consume(AND)
            alternatives[-1].append(parse_unary())
        return OR, tuple((AND, tuple(operands)) for operands in alternatives)

    try:
        return parse_expression(terminator=None)
    except RecursionError:
        raise ValueError("the parentheses are nested too deeply") from None


def iter_clauses(
    search: SearchTree, is_positive: bool = True
) -> Iterator[tuple[Clause, bool]]:
    """Yield each clause with a flag that is True if it is positive and False if it is negated."""
    if isinstance(search, Clause):
        yield search, is_positive
        return
    operator, operands = search
    for operand in operands:
        yield from iter_clauses(operand, is_positive != (operator == NOT))


def _analyze_field(name: str) -> Column:
    """Return a struct of a field's raw value, lowercased value and space-padded words."""
    lowercased = F.col(f"folded_{name}")
    words = F.regexp_replace(
        F.concat(F.lit(" "), lowercased, F.lit(" ")), _WORD_SEPARATOR_PATTERN, " "
    )
    return F.struct(
        F.col(name).alias("value"), lowercased.alias("folded"), words.alias("words")
    )


def _count_hits(clause: Clause) -> Column:
    fields = F.col("prepared")
    if clause.field is None:
        # Prefilter with a single substring check so most documents skip per-field matching.
        hits = F.size(F.filter(fields, lambda field: clause.fits(field)))
        return F.when(F.col("all_words").contains(clause.clue), hits).otherwise(0)
    if clause.field not in ALL_FIELDS:
        return F.lit(0)
    return F.when(clause.fits(fields[ALL_FIELDS.index(clause.field)]), 1).otherwise(0)


class SearchBlock:
    """A batch of searches evaluated together. Shared clauses are evaluated only once."""

    def __init__(self, queries: Sequence[tuple[int, str | None]]) -> None:
        self.searches: dict[int, SearchTree] = {}
        self.errors: dict[int, str | None] = {}
        for search_id, text in queries:
            try:
                self.searches[search_id], self.errors[search_id] = (
                    parse_search(text),
                    None,
                )
            except ValueError as error:
                self.errors[search_id] = str(error)
        all_clauses = (
            clause
            for search in self.searches.values()
            for clause, _ in iter_clauses(search)
        )
        self.clauses: Mapping[Clause, int] = {
            c: i for i, c in enumerate(dict.fromkeys(all_clauses))
        }

    def with_hits(self, documents: DataFrame) -> DataFrame:
        """Add a `hits` array with the number of matching document fields for each of `clauses`."""
        case_mapping = string.ascii_uppercase, string.ascii_lowercase
        lowercase_cols = {
            f"folded_{name}": F.translate(name, *case_mapping) for name in ALL_FIELDS
        }
        analyzed_cols = {"prepared": F.array(*map(_analyze_field, ALL_FIELDS))}
        analyzed_df = with_columns_evaluated_once(
            documents.withColumns(lowercase_cols), analyzed_cols
        )
        all_words_df = with_columns_evaluated_once(
            analyzed_df, {"all_words": F.concat_ws("", "prepared.words")}
        )
        hits = F.array(*map(_count_hits, self.clauses)).cast("array<tinyint>")
        return with_columns_evaluated_once(all_words_df, {"hits": hits}).select(
            *documents.columns, "hits"
        )

    def _condition(self, search: SearchTree) -> Column:
        if isinstance(search, Clause):
            return F.col("hits")[self.clauses[search]] > 0
        operator, operands = search
        conditions = map(self._condition, operands)
        if operator == NOT:
            return ~next(conditions)
        return reduce(and_ if operator == AND else or_, conditions)

    def matches(self, hits_df: DataFrame) -> DataFrame:
        """Return one row per document and matching `search_id`."""
        matched_ids = (
            F.when(self._condition(search), search_id)
            for search_id, search in self.searches.items()
        )
        exploded_ids = F.explode(F.array(*matched_ids).cast("array<bigint>"))
        return hits_df.withColumn("search_id", exploded_ids).filter(
            F.isnotnull("search_id")
        )


def iter_search_blocks(searches: DataFrame) -> Iterator[tuple[SearchBlock, DataFrame]]:
    """Batch `search_id` and `search_text` rows into blocks, each with a DataFrame of parse errors.

    Always yields at least one block, even for empty input.
    """
    rows = searches.select("search_id", "search_text").toLocalIterator()
    blocks = map(SearchBlock, batched(rows, SEARCHES_PER_PASS))
    block = next(blocks, SearchBlock([]))
    while block:
        errors = list(block.errors.items())
        yield block, searches.sparkSession.createDataFrame(
            errors, "search_id bigint, error string"
        )
        block = next(blocks, None)
