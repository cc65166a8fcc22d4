"""Walks over JSON text of any shape and depth, which no declared schema covers."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator


class Number(str):
    """A JSON number as it was written, so that none loses digits."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def parse(text: str | None):
    """The value of a text that is wholly one JSON value; ValueError for any other, or one nested too deeply to read.

    Of a name repeated within an object the last value is kept.
    """
    if text is None:
        raise ValueError("no text")
    try:
        return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=_refuse)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def json_type(value) -> str:
    if value is None:
        return "null"
    for kind, name in ((bool, "boolean"), (Number, "number"), (str, "string"), (list, "array")):
        if isinstance(value, kind):
            return name
    return "object"


def fields(value: dict) -> Iterator[tuple[str, str]]:
    """Path and JSON type of every member and array element of an object, such as ``payload[].user.login``."""
    todo = list(value.items())
    while todo:
        path, item = todo.pop()
        yield path, json_type(item)
        if isinstance(item, dict):
            todo.extend((f"{path}.{name}", member) for name, member in item.items())
        elif isinstance(item, list):
            todo.extend((f"{path}[]", element) for element in item)


def pseudonym(secret: str, name: str) -> str:
    return hashlib.sha256((secret + name).encode("utf-8", "surrogatepass")).hexdigest()


def replace_logins(value, secret: str) -> int:
    """Put pseudonyms in place of the text members named ``login`` at any depth; returns how many."""
    replaced, todo = 0, [value]
    while todo:
        item = todo.pop()
        if isinstance(item, dict):
            login = item.get("login")
            if json_type(login) == "string":
                item["login"] = pseudonym(secret, login)
                replaced += 1
            todo.extend(item.values())
        elif isinstance(item, list):
            todo.extend(item)
    return replaced


def to_text(value) -> str:
    """JSON text of a parsed value, its numbers as they were written."""
    parts, todo = [], [value]
    while todo:
        item = todo.pop()
        if isinstance(item, tuple):
            parts.append(item[0])
        elif isinstance(item, dict):
            members = [x for name, member in item.items() for x in ((",",), (json.dumps(name) + ":",), member)]
            todo.extend(reversed([("{",), *members[1:], ("}",)]))
        elif isinstance(item, list):
            elements = [x for element in item for x in ((",",), element)]
            todo.extend(reversed([("[",), *elements[1:], ("]",)]))
        else:
            parts.append(item if isinstance(item, Number) else json.dumps(item))
    return "".join(parts)
