"""Parse HTML into a stream of tag and word tokens, and into text blocks annotated with markup metadata."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

# Void elements, elements whose content is never page text, and inline elements that do not end a block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that structure body text without extending the DOM path.
_FLOW_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "masthead menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe widget".split()
)

# How explicitly a block's ancestors declare it as main content, from weakest to strongest.
UNDECLARED, IN_MAIN, IN_ARTICLE = range(3)


@dataclass(slots=True)
class Region:
    """An open HTML element. ``path`` is a hash of its DOM path, which is stable across pages that share a template.

    ``suspect`` elements are treated as boilerplate unless they wrap the article, as in ``<body class="has-sidebar">``.
    """

    tag: str
    parent: "Region | None" = None
    path: int = 0
    declared: int = UNDECLARED
    unseen: bool = False
    furniture: bool = False
    suspect: bool = False


@dataclass(slots=True)
class Block:
    """A paragraph, heading or other block of text, whose words are the tokens from ``start`` to ``end``."""

    text: str
    start: int
    end: int
    region: Region
    only_links: bool


def parse_page(html: str) -> tuple[list[str], list[Block]]:
    """Parse a page into tokens and text blocks. The HTML does not need to be well-formed."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.tokens, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tokens: list[str] = []
        self.blocks: list[Block] = []
        self._open = [Region("")]
        self._open_tags = Counter()
        self._regions = []
        self._text, self._only_links = [], True

    def handle_starttag(self, tag, attrs):
        is_inline = tag in _INLINE_TAGS or tag in _IGNORED_TAGS
        if not is_inline:
            self._end_block(f"<{tag}>")
            if (
                self._open_tags["p"]
                and tag not in _VOID_TAGS
                or tag in _IMPLICITLY_CLOSED_TAGS
                and self._open[-1].tag == tag
            ):
                self._close("p" if self._open_tags["p"] else tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        region = Region(
            tag,
            parent,
            parent.path,
            parent.declared,
            parent.unseen or tag in _IGNORED_TAGS,
            parent.furniture,
        )
        if attrs or not (is_inline or tag in _FLOW_TAGS):
            _classify_region(region, dict(attrs), is_inline)
        self._open.append(region)
        self._open_tags[tag] += 1
        self._regions.append(region)
        if not region.furniture and (
            region.declared == IN_MAIN > parent.declared
            or tag == "h1"
            and region.declared
        ):
            for wrapper in self._open:
                wrapper.suspect = False

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_block(f"</{tag}>")
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._text.append(data)
            self._only_links &= self._open_tags["a"] > 0 or not any(
                map(str.isalnum, data)
            )

    def parse_marked_section(self, start, report=1):
        """Parse ``<![...`` as a comment, as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self):
        super().close()
        self._end_block("</>")
        for region in self._regions:
            region.furniture |= region.suspect or region.parent.furniture

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self, tag_token: str) -> None:
        if words := "".join(self._text).split():
            start = len(self.tokens)
            self.tokens += words
            self.blocks.append(
                Block(
                    " ".join(words),
                    start,
                    len(self.tokens),
                    self._open[-1],
                    self._only_links,
                )
            )
        self.tokens.append(tag_token)
        self._text, self._only_links = [], True


def _classify_region(
    region: Region, attributes: dict[str, str | None], is_inline: bool
) -> None:
    tag = region.tag
    role = attributes.get("role")
    classes = attributes.get("class") or ""
    names = re.findall("[a-z]+", f"{classes} {attributes.get('id') or ''}".lower())
    has_boilerplate_name = tag not in (
        "html",
        "body",
    ) and not _BOILERPLATE_NAMES.isdisjoint(names)
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    region.unseen |= is_hidden or is_inline and has_boilerplate_name
    if is_inline:
        return
    region.furniture |= tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    region.suspect = has_boilerplate_name or tag in ("form", "header")
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        region.declared = IN_ARTICLE
    elif tag == "main" or role == "main":
        region.declared = max(region.declared, IN_MAIN)
    if tag not in _FLOW_TAGS:
        region.path = crc32(f"{tag}.{classes}".encode(errors="replace"), region.path)
