"""Resolve a page's links to absolute URLs."""

import re

# Captures the five URL components, each with its delimiter (RFC 3986, appendix B).
_URL_PATTERN = re.compile(
    r"([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def resolve_link(base_url: str, href: str) -> str:
    """Resolve ``href`` against ``base_url`` according to RFC 3986, section 5.2.

    Links are later matched by exact string, which rules out ``urljoin``: it drops empty queries,
    fragments and path segments, and it raises on a malformed host.
    """
    scheme, host, path, query, fragment = _URL_PATTERN.match(
        href.strip(" \t\n\f\r")
    ).groups("")
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.match(
        base_url
    ).groups("")
    if not scheme and not host:
        if not path:
            return (
                base_scheme + base_host + base_path + (query or base_query) + fragment
            )
        host = base_host
        if not path.startswith("/"):
            base_dir = base_path[: base_path.rfind("/") + 1]
            path = (base_dir or ("/" if host else "")) + path
    return (
        (scheme or base_scheme) + host + _remove_dot_segments(path) + query + fragment
    )


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    resolved_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return root + "/".join(resolved_segments)
