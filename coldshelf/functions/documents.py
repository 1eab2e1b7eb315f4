"""Parse and flatten YAML, JSON, TOML and INI documents with unknown schemas.

Spark has no parser for most of these formats, so documents are parsed in Python, in one
Arrow-batched pass without a shuffle. YAML and JSON values are built without recursion, so that
neither the length nor the nesting depth of a document affects how it is interpreted.
"""

from __future__ import annotations

import configparser
import json
import math
import re
import tomllib
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

try:
    import yaml
except ImportError:
    yaml = None

LEAVES_SCHEMA = (
    "array<struct<key: string, kind: string, text_value: string, number_value: double>>"
)

_YAML_TAG = "tag:yaml.org,2002:"
_TYPED_TAGS = ("int", "float", "bool")
_TEXT_TAGS = ("str", "timestamp", "binary", "value")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_JSON_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"|[][{}])', re.S)


def parse_yaml(text: str, *, typed: bool = True) -> Any:
    """Parse YAML 1.1, keeping keys and dates as their original strings.

    If ``typed`` is false, numbers and booleans also remain strings. Raises ValueError if malformed.
    """
    _require_yaml()
    try:
        return _YamlReader(text, typed).document()
    except (yaml.YAMLError, LookupError) as error:
        raise ValueError(f"malformed YAML: {error}") from error


def format_yaml(document: Any) -> str:
    _require_yaml()
    return yaml.safe_dump(document, sort_keys=False, allow_unicode=True)


def parse_json(text: str) -> Any:
    """Parse strict JSON (no NaN), reading numbers as floats. Raises ValueError if malformed."""
    decode = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant).decode
    try:
        return decode(text)
    except RecursionError:
        return _parse_bottom_up(text, decode)


def parse_ini(text: str) -> dict[str, dict[str, str]]:
    """Parse INI text into sections, preserving key case. Raises ValueError if malformed."""
    parser = configparser.ConfigParser(interpolation=None)
    parser.optionxform = str
    try:
        parser.read_string(text)
    except configparser.Error as error:
        raise ValueError(f"malformed INI: {error}") from error
    return {section: dict(parser[section]) for section in parser.sections()}


PARSERS = {
    "json": parse_json,
    "yaml": parse_yaml,
    "toml": tomllib.loads,
    "ini": parse_ini,
}


def make_document_udf(
    convert: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a per-document function in an Arrow UDF. ``return_type`` is a DDL type string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def convert_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(convert, *(values.to_pylist() for values in columns)), arrow_type
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it in filters and parse twice.
    return arrow_udf(convert_batch, spark_type).asNondeterministic()


def flatten_document(
    text: Column, file_format: Column, *, lower_keys: bool = False
) -> Column:
    """Flatten a document into an array of leaves with dotted keys, matching `LEAVES_SCHEMA`.

    ``file_format`` is a key of `PARSERS`. Returns null unless the text is a well-formed mapping.
    Lists are treated as leaves. If dotted keys collide, the path with the longer key at the first
    differing level takes precedence.
    """

    def extract_leaves(text: str | None, file_format: str) -> list[tuple] | None:
        try:
            document = PARSERS[file_format](text or "")
        except (ValueError, RecursionError):
            return None
        if not isinstance(document, dict):
            return None
        flattened = {
            key.lower() if lower_keys else key: value
            for key, value in _iter_leaves(document)
        }
        return [
            (_replace_lone_surrogates(key), *_classify_leaf(value))
            for key, value in flattened.items()
        ]

    return make_document_udf(extract_leaves, LEAVES_SCHEMA)(text, file_format)


def _iter_leaves(document: dict) -> Iterator[tuple[str, Any]]:
    """Yield (dotted key, leaf) pairs, visiting shorter keys first so longer ones overwrite them."""
    stack = [("", document)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            keys = reversed(sorted(value, key=len))
            stack.extend((f"{path}.{key}", value[key]) for key in keys)
        else:
            yield path[1:], value


def _classify_leaf(leaf: Any) -> tuple[str, str | None, float | None]:
    if leaf is None:
        return "null", None, None
    if isinstance(leaf, bool):
        return "boolean", "true" if leaf else "false", None
    if isinstance(leaf, list):
        return "list", None, float(len(leaf))
    if not isinstance(leaf, int | float):
        return "text", _replace_lone_surrogates(str(leaf)), None
    try:
        return "number", None, float(leaf)
    except OverflowError:
        return "number", None, math.inf if leaf > 0 else -math.inf


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which escape sequences can produce but UTF-8 cannot encode."""
    return text if text.isascii() else _LONE_SURROGATE.sub("�", text)


class _YamlReader:
    """Builds a single document from YAML parser events, using an explicit stack."""

    def __init__(self, text: str, typed: bool):
        self._loader = (yaml.CSafeLoader if yaml.__with_libyaml__ else yaml.SafeLoader)(
            text
        )
        self._typed = typed
        # The parser slows down with each open bracket, so fail fast on unclosed ones.
        # A closing bracket ends at most two nesting levels.
        self._closable_levels = 2 * (text.count("]") + text.count("}"))

    def document(self) -> Any:
        documents, anchors, flow_depth = [], {}, 0
        stack = [(None, documents)]
        for event in iter(self._loader.get_event, None):
            match event:
                case yaml.CollectionStartEvent():
                    stack.append((event, []))
                    flow_depth += bool(event.flow_style)
                    if flow_depth > self._closable_levels:
                        raise ValueError("a YAML list or map is not closed")
                    continue
                case yaml.CollectionEndEvent():
                    event, items = stack.pop()
                    flow_depth -= bool(event.flow_style)
                    item = self._collection(event, items)
                case yaml.ScalarEvent(tag=None | "!"):
                    tag = self._loader.resolve(
                        yaml.ScalarNode, event.value, event.implicit
                    )
                    item = yaml.ScalarNode(tag, event.value)
                case yaml.ScalarEvent():
                    item = yaml.ScalarNode(event.tag, event.value)
                case yaml.AliasEvent():
                    item = anchors[event.anchor]
                case _:
                    continue
            anchors[event.anchor] = item
            stack[-1][1].append(item)
        if len(documents) > 1:
            raise ValueError("the text holds more than one YAML document")
        return self._value(documents[0]) if documents else None

    def _value(self, item: Any) -> Any:
        if not isinstance(item, yaml.ScalarNode):
            return item
        tag_name = item.tag.removeprefix(_YAML_TAG)
        if tag_name in _TEXT_TAGS or (tag_name in _TYPED_TAGS and not self._typed):
            return item.value
        if tag_name not in (*_TYPED_TAGS, "null"):
            raise ValueError(f"a single value cannot have the tag {item.tag}")
        try:
            return self._loader.yaml_constructors[item.tag](self._loader, item)
        except ValueError:
            # int() rejects strings with thousands of digits; float() has no such limit.
            return float(item.value.replace("_", ""))

    def _collection(self, start_event: Any, items: list) -> list | dict:
        is_list = isinstance(start_event, yaml.SequenceStartEvent)
        allowed_tags = ("!", "seq", "omap", "pairs") if is_list else ("!", "map", "set")
        if (start_event.tag or "!").removeprefix(_YAML_TAG) not in allowed_tags:
            raise ValueError(f"a list or map cannot have the tag {start_event.tag}")
        if is_list:
            return list(map(self._value, items))
        inherited, explicit = {}, {}
        for key_node, item in zip(items[::2], items[1::2], strict=True):
            if not isinstance(key_node, yaml.ScalarNode):
                raise ValueError("a list or map cannot be a name")
            if key_node.tag != f"{_YAML_TAG}merge":
                explicit[key_node.value] = self._value(item)
                continue
            for merge_source in reversed(item) if isinstance(item, list) else [item]:
                if not isinstance(merge_source, dict):
                    raise ValueError("only maps can be merged")
                inherited |= merge_source
        return inherited | explicit


def _parse_bottom_up(text: str, decode: Callable[[str], Any]) -> Any:
    """Parse JSON containers innermost first, replacing each with an ``[index]`` placeholder."""
    parsed, stack = [], [[]]

    def resolve_placeholder(value: Any) -> Any:
        return parsed[int(value[0])] if isinstance(value, list) else value

    for token in _JSON_STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = decode("".join(stack.pop()))
            for key in (
                container if isinstance(container, dict) else range(len(container))
            ):
                container[key] = resolve_placeholder(container[key])
            stack[-1].append(f"[{len(parsed)}]")
            parsed.append(container)
    if len(stack) > 1:
        raise ValueError("a JSON list or map is not closed")
    return resolve_placeholder(decode("".join(stack[0])))


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _require_yaml() -> None:
    if yaml is None:
        raise ImportError("manifests and YAML settings need the PyYAML package")
