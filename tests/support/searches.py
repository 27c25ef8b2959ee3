"""Brute-force reference evaluator for search queries, using Python's parser for the operators."""

import ast
import fnmatch
import re

TRIM_CHARS = "".join(map(chr, range(33)))


def ascii_lower(text):
    return "".join(char.lower() if char.isascii() else char for char in text)


def words(text):
    normalized = "".join(
        char if char.isalnum() or not char.isascii() else " "
        for char in ascii_lower(text)
    )
    return [word for word in normalized.split(" ") if word]


def build_phrase_matcher(text):
    phrase_words = words(text)
    if not phrase_words:
        raise SyntaxError
    return lambda value: any(
        words(value)[i : i + len(phrase_words)] == phrase_words
        for i in range(len(words(value)))
    )


def parse_clause(text):
    """Parse the leading clause of `text` and return its predicate and the remaining text."""
    if text.startswith('"') and text.count('"') > 1:
        _, content, rest = text.split('"', 2)
        return build_phrase_matcher(content), rest
    if text.startswith("[") and "]" in text:
        content, rest = text[1:].split("]", 1)
        low, _, high = content.partition(" TO ")
        if not (low and high) or set(low + high) & set(TRIM_CHARS + "["):
            raise SyntaxError
        return (
            lambda value: (low == "*" or low <= value)
            and (high == "*" or value <= high),
            rest,
        )
    term = re.split(f"[{re.escape(TRIM_CHARS + '()[]{}":^~\\')}]", text)[0]
    if not term or term[0] in "+-!":
        raise SyntaxError
    if not set(term) & set("*?"):
        return build_phrase_matcher(term), text[len(term) :]
    return (
        lambda value: fnmatch.filter(
            [ascii_lower(value), *words(value)], ascii_lower(term)
        ),
        text[len(term) :],
    )


def _to_python_tokens(text, clauses):
    while text := text.lstrip(TRIM_CHARS):
        if operator := re.match(r"[()]|(AND|OR|NOT)(?=[\x00-\x20()]|\Z)", text):
            text = text[operator.end() :]
            yield operator[0].lower()
            continue
        field_match = re.match(r"([A-Za-z0-9]+):", text)
        predicate, text = parse_clause(
            text[field_match.end() :] if field_match else text
        )
        if text and text[0] not in TRIM_CHARS + "()":
            raise SyntaxError
        clauses.append((field_match and field_match[1], predicate))
        yield str(len(clauses) - 1)


def build_matcher(query):
    """Return a predicate that tests a document against `query`, or None if the query is invalid."""
    clauses = []
    try:
        source = " ".join(_to_python_tokens(query or "", clauses))
        tree = ast.parse(
            re.sub(r"(?<=[\d)]) (?=[\d(]|not)", " and ", source), mode="eval"
        ).body
    except SyntaxError:
        return None
    if "( )" in source:
        return None

    def evaluate(node, document):
        if isinstance(node, ast.Constant):
            field, predicate = clauses[node.value]
            return any(
                predicate(v)
                for name, v in document.items()
                if v and field in (None, name)
            )
        if isinstance(node, ast.UnaryOp):
            return not evaluate(node.operand, document)
        combine = all if isinstance(node.op, ast.And) else any
        return combine(evaluate(operand, document) for operand in node.values)

    return lambda document: evaluate(tree, document)
