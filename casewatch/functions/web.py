"""Extract links from HTML, URLs from plain text and sources from a search service's JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    btrim,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substr,
    transform,
    when,
)

from casewatch.functions.columns import bind

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_VALUE = r"""(?>"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
# A single left-to-right scan consumes comments, scripts, styles and whole start tags, so that
# nothing inside them is mistaken for an anchor. Group 2 only captures for a real <a> tag.
_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    rf"|(script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])|\z)"
    rf"|a([\s/]{_ATTRIBUTES})>"
    rf"|[a-z]{_ATTRIBUTES})"
)
_OTHER_ATTRIBUTE = rf"(?!href\s*+=)[^\s/=]++(?:\s*+=\s*+{_VALUE})?+"
_HREF = (
    rf"(?i)^(?:[\s/]++|{_OTHER_ATTRIBUTE})*+href\s*+=\s*+"
    r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|\S*+)"""
)
_CITATION = r'https?://[^\p{IsWhite_Space}"()\[\]<>]*+'

# Group 1 captures a JSON string without its opening quote. No other JSON value starts with the
# string marker.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "_"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1)),
}


def extract_hrefs(html: Column | str) -> Column:
    """Extract each anchor's ``href`` ('' if absent) in document order, decoding ``&amp;``."""

    def extract_href(attributes: Column) -> Column:
        return replace(regexp_extract(attributes, _HREF, 1), lit("&amp;"), lit("&"))

    return transform(
        array_remove(regexp_extract_all(html, lit(_MARKUP), 2), ""), extract_href
    )


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def extract_cited_urls(text: Column | str) -> Column:
    """Extract all URLs from plain text, stripping trailing sentence punctuation."""
    urls = regexp_extract_all(text, lit(_CITATION), 0)
    return transform(urls, lambda url: rtrim(url, lit(".,;")))


def host_of(url: Column | str) -> Column:
    """Return the lowercase host of an HTTP or HTTPS URL, or '' for any other string."""
    return lower(regexp_extract(url, "(?i)^https?://([^/:?#]*)", 1))


def extract_search_sources(executed_tools: Column | str) -> Column:
    """Extract the sources from every tool's search results, in order.

    Malformed JSON returns an empty array. For duplicate keys, the last value is used.

    With a string schema, Spark's parser returns the text of any value, so a string containing a
    JSON object is indistinguishable from a real object. Every string is therefore prefixed with a
    marker before the JSON is parsed one level at a time.
    """

    def extract_tool_sources(tool: Column) -> Column:
        results = _parse_json_fields(tool, "array<string>", "search_results")[
            f"{_STRING_MARKER}search_results"
        ]
        return array_compact(transform(results, _extract_result_source))

    marked_json = regexp_replace(executed_tools, _JSON_STRING, f'"{_STRING_MARKER}$1')
    sources_per_tool = transform(
        _parse_strict_json_array(marked_json), extract_tool_sources
    )
    return coalesce(flatten(array_compact(sources_per_tool)), array())


def _parse_strict_json_array(marked_json: Column) -> Column:
    """Parse a JSON array, returning null unless the entire input is a single valid array.

    Spark's parser ignores content after the first JSON value. To detect trailing content, wrap the
    input in an outer array with an unmarked sentinel as the second element, then check that the
    sentinel was parsed.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(get(parsed, 1) == array(lit("end")), get(parsed, 0))

    wrapped_json = concat(lit("["), marked_json, lit(', ["end"]]'))
    return bind(
        from_json(wrapped_json, "array<array<string>>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def _parse_json_fields(value: Column, data_type: str, *names: str) -> Column:
    """Parse the named fields of a JSON object into a struct, returning null for non-objects."""
    schema = ", ".join(f"{_STRING_MARKER}{name} {data_type}" for name in names)
    return when(value.startswith("{"), from_json(value, schema, _STRICT_JSON_OPTIONS))


def _extract_result_source(result: Column) -> Column:
    """Return a search result object's ``url``, falling back to its ``source`` and then to ''.

    If the result is an array, return its first element. Any other value returns null.
    """

    def get_url_or_source(fields: Column) -> Column:
        url, source = (
            _decode_marked_string(fields[_STRING_MARKER + name])
            for name in ("url", "source")
        )
        return when(fields.isNotNull(), coalesce(when(url != "", url), source, lit("")))

    first_item = _decode_marked_string(
        get(from_json(result, "array<string>", _STRICT_JSON_OPTIONS), 0)
    )
    fields = _parse_json_fields(result, "string", "url", "source")
    return when(result.startswith("["), first_item).otherwise(
        bind(fields, get_url_or_source)
    )


def _decode_marked_string(value: Column) -> Column:
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )
