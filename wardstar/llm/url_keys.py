"""SURT sort keys for URLs, with the host reversed so that a domain's pages sort together."""

import hashlib
import re
import string
from urllib.parse import quote

_URL = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?::(?P<port>[0-9]*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_MAX_KEY_LENGTH = 1024


def to_printable_url(url: str | None) -> str:
    """Percent-encode a URL to visible ASCII for headers and index lines. None gives `about:blank`."""
    return quote((url or "").strip(), safe=string.punctuation) or "about:blank"


def to_surt_key(url: str | None) -> str:
    """`https://www.Example.com:443/A?b=2&a=1#top` becomes `com,example)/a?a=1&b=2`.

    Any text has a key. One that is too long ends in a digest of the whole.
    """
    parts = _URL.fullmatch(to_printable_url(url).lower())
    host = parts["host"].strip(".").removeprefix("www.")
    key = ",".join(reversed(host.split(".")))
    if parts["port"] and parts["port"] != _DEFAULT_PORTS.get(parts["scheme"]):
        key += f":{parts['port']}"
    key += f"){parts['path'] or '/'}"
    if parts["query"]:
        key += "?" + "&".join(sorted(parts["query"].split("&")))
    if len(key) > _MAX_KEY_LENGTH:
        key = key[:_MAX_KEY_LENGTH] + hashlib.sha1(key.encode()).hexdigest()
    return key
