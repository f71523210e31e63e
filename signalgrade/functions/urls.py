"""Request attribution: which provider and which view a page URL names.

Everything is regex and higher-order array functions over the URL text, so a table
of billions of requests is resolved inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Provider ids: a lower-case letter then 4 to 9 lower-case letters or digits, to the end.
ID_PATTERN = r"^[a-z][a-z0-9]{4,9}\z"
# Query keys that may carry the provider id, in order of preference.
ID_KEYS = ("cspId", "cspid", "csp_id", "id")
# A URL whose path followed by its host matches this shows the service-SLA view.
SERVICE_SITE_PATTERN = r"(?i)service[-_]?sla"
PAYOUT_PREFIX = "/payout/"

_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def url_parts(url: Column) -> dict[str, Column]:
    """Scheme, host, path, query (between '?' and '#') and fragment (after '#')."""
    return {
        "scheme": F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1),
        "host": F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1),
        "path": F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1),
        "query": F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
        "fragment": F.regexp_extract(url, r"(?s)^[^#]*#(.*)$", 1),
        "has_fragment": F.instr(url, "#") > 0,
    }


def form_decode(text: Column) -> Column:
    """Form decoding: '+' is a space and %XX sequences are UTF-8; bad escapes stay as typed."""
    return F.coalesce(F.try_url_decode(text), text)


def form_pairs(query: Column) -> Column:
    """A form-encoded string as an array of decoded ``{k, v}`` pairs, in order."""
    raw = F.filter(F.split(query, "&"), lambda p: p != "")
    return F.transform(
        raw,
        lambda p: F.struct(
            form_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, form_decode(F.substr(p, F.instr(p, "=") + 1)))
            .otherwise(F.lit("")).alias("v")),
    )


def first_value(pairs: Column, key: str) -> Column:
    """Value of the first pair named ``key`` (case-sensitive), NULL when absent."""
    return F.try_element_at(F.filter(pairs, lambda p: p["k"] == F.lit(key)), F.lit(1))["v"]


def path_segments(path: Column) -> Column:
    """Non-empty '/'-separated segments of a path."""
    return F.filter(F.split(path, "/"), lambda s: s != "")


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def is_provider_id(c: Column) -> Column:
    return F.coalesce(c.rlike(ID_PATTERN), F.lit(False))


def _id_steps(pairs: Column, fragment: Column, fragment_pairs: Column, segments: Column,
              use_path: Column) -> tuple[Column, Column, Column]:
    """Candidates from the query keys, the fragment and the last path segment (or NULL)."""
    from_query = F.lit(None).cast("string")
    for key in reversed(ID_KEYS):
        v = first_value(pairs, key)
        from_query = F.when(F.coalesce(v, F.lit("")) != "", v).otherwise(from_query)
    from_fragment = F.when(F.instr(fragment, "=") > 0, first_value(fragment_pairs, "cspId")).otherwise(fragment)
    from_fragment = F.when(F.coalesce(from_fragment, F.lit("")) != "", from_fragment)
    last = F.try_element_at(segments, F.lit(-1))
    from_path = F.when(use_path & (F.instr(last, ".") == 0) & is_provider_id(F.lower(last)), last)
    return from_query, from_fragment, from_path


def _choose_id(from_query: Column, from_fragment: Column, from_path: Column) -> tuple[Column, Column]:
    """The first step with a candidate decides; the candidate is trimmed, lower-cased and
    validated, and an invalid one gives NULL without falling through."""
    source = (F.when(from_query.isNotNull(), F.lit("query"))
              .when(from_fragment.isNotNull(), F.lit("fragment"))
              .when(from_path.isNotNull(), F.lit("path")))
    candidate = F.lower(strip_whitespace(F.coalesce(from_query, from_fragment, from_path)))
    return F.when(is_provider_id(candidate), candidate), source


def _view(track: Column, path: Column, host: Column) -> Column:
    by_site = F.when(F.concat(path, host).rlike(SERVICE_SITE_PATTERN), F.lit("B")).otherwise(F.lit("A"))
    return F.when(track.isin("A", "B"), track).otherwise(by_site)


def _canonical(scheme: Column, host: Column, segments: Column) -> Column:
    last = F.lower(F.try_element_at(segments, F.lit(-1)))
    prefix = F.aggregate(_init(segments), F.lit(""), lambda acc, s: F.concat(acc, s, F.lit("/")))
    ok = is_provider_id(last) & (F.instr(last, ".") == 0)
    return F.when(ok, F.concat(scheme, F.lit("://"), host, F.lit("/"), prefix, F.lit("?cspId="), last))


def _fragment_pairs(fragment: Column) -> Column:
    return F.when(F.instr(fragment, "=") > 0, form_pairs(fragment))


def resolve_provider_id(url: Column, use_path: Column | bool = True) -> Column:
    """Struct ``{provider_id, source}`` for a page URL.

    Query keys first, then the fragment, then the last path segment (when ``use_path``).
    """
    parts = url_parts(url)
    use_path = F.lit(use_path) if isinstance(use_path, bool) else use_path
    steps = _id_steps(form_pairs(parts["query"]), parts["fragment"], _fragment_pairs(parts["fragment"]),
                      path_segments(parts["path"]), use_path)
    pid, source = _choose_id(*steps)
    return F.struct(pid.alias("provider_id"), source.alias("source"))


def is_payout_page(url: Column) -> Column:
    return F.startswith(url_parts(url)["path"], F.lit(PAYOUT_PREFIX))


def resolve_view(url: Column) -> Column:
    """'A' or 'B': the decoded first ``track`` query value when exactly A/B, else by site."""
    parts = url_parts(url)
    return _view(first_value(form_pairs(parts["query"]), "track"), parts["path"], parts["host"])


def canonical_url(url: Column) -> Column:
    """Rewrite ``.../<id>`` to ``.../?cspId=<id>`` without query or fragment; NULL if not an id."""
    parts = url_parts(url)
    return _canonical(parts["scheme"], parts["host"], path_segments(parts["path"]))


def _init(arr: Column) -> Column:
    """All elements but the last."""
    return F.filter(arr, lambda x, i: i < F.size(arr) - 1)


def with_url_resolution(df: DataFrame, url: str = "url") -> DataFrame:
    """Add provider_id, source, view, canonical_url and is_payout for column ``url``.

    The same rules as the Column functions above, computed in stages: the URL is split once
    and the query and fragment are decoded once into pair arrays, and every later step reads
    those columns.  Adjacent projections that reuse an expensive column are not merged by
    the optimizer, so nothing is evaluated twice per row.  Payout pages skip the path step.
    """
    parts = url_parts(F.col(url))
    names = ("scheme", "host", "path", "query", "fragment")
    staged = df.select("*", *[parts[k].alias(f"_u_{k}") for k in names])
    staged = staged.select("*", form_pairs(F.col("_u_query")).alias("_u_pairs"),
                           _fragment_pairs(F.col("_u_fragment")).alias("_u_fpairs"),
                           path_segments(F.col("_u_path")).alias("_u_segs"),
                           F.startswith(F.col("_u_path"), F.lit(PAYOUT_PREFIX)).alias("is_payout"))
    steps = _id_steps(F.col("_u_pairs"), F.col("_u_fragment"), F.col("_u_fpairs"), F.col("_u_segs"),
                      ~F.col("is_payout"))
    staged = staged.select("*", *[c.alias(f"_u_s{i}") for i, c in enumerate(steps)])
    pid, source = _choose_id(F.col("_u_s0"), F.col("_u_s1"), F.col("_u_s2"))
    out = staged.select(
        "*", pid.alias("provider_id"), source.alias("source"),
        _view(first_value(F.col("_u_pairs"), "track"), F.col("_u_path"), F.col("_u_host")).alias("view"),
        _canonical(F.col("_u_scheme"), F.col("_u_host"), F.col("_u_segs")).alias("canonical_url"))
    return out.drop(*[c for c in out.columns if c.startswith("_u_")])
