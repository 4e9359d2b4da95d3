"""Parse a web page into leaf text blocks and extract features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that delimit a text block. All others are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr iframe legend li main
    menu nav noscript object ol p pre section select summary svg table tbody td template tfoot th
    thead tr ul video""".split()
)
# Elements whose content is not rendered as body text. They do not split the enclosing block.
INVISIBLE_TAGS = frozenset(
    "button iframe noscript object select svg template video".split()
)
# Elements that format text but do not define a page region.
TEXT_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)
# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion footer
    form login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply responses search share sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Tags and words that indicate the main content.
CONTENT_WORDS = frozenset("article content entry main post story".split())

# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr")}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1[^>]*+>|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `region` is its nearest ancestor-or-self whose tag is not in `TEXT_TAGS`."""

    tag: str
    names: frozenset[str] = frozenset()
    parent: "Element | None" = None
    is_unseen: bool = False
    region: "Element | None" = None
    size: int = 0

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries. `linked` counts its characters inside links."""

    text: str
    linked: int
    element: Element


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag, parent=parent, is_unseen=parent.is_unseen or tag in INVISIBLE_TAGS
    )
    element.region = parent.region if tag in TEXT_TAGS else element
    if attributes:
        values = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        raw_names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
        element.names = frozenset(
            part.lower() for part in _NAME_PART_PATTERN.findall(raw_names)
        )
        if "hidden" in values or _DISPLAY_NONE_PATTERN.search(values.get("style", "")):
            element.is_unseen = True
    return element


def parse(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible, non-empty blocks and all its block elements, in document order.

    Character references are decoded and whitespace is collapsed. Malformed input is accepted: an
    unclosed element ends with its parent, and an unmatched end tag only ends the current block.
    """
    root = Element("html")
    root.region = root
    blocks = []
    elements = [root]
    stack = [root]
    open_tags = Counter()
    fragments = []
    container = root
    link_chars = 0
    in_link = False
    parts = iter([*_MARKUP_PATTERN.split(html), None, "/", "body", ""])
    for text, _, closing, tag, attributes in zip(
        parts, parts, parts, parts, parts, strict=True
    ):
        is_visible = not stack[-1].is_unseen
        if text and is_visible:
            fragments.append(unescape(text))
            link_chars += len(fragments[-1].strip()) if in_link else 0
            container = stack[-1]
        tag = tag and tag.lower()
        if tag not in BLOCK_TAGS:
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br" and is_visible:
                fragments.append(" ")
            continue
        if fragments and tag not in INVISIBLE_TAGS:
            if block_text := " ".join("".join(fragments).split()):
                blocks.append(
                    Block(block_text, min(link_chars, len(block_text)), container)
                )
            fragments, link_chars = [], 0
        if closing:
            in_link, remaining = False, open_tags[tag] - 1
            while open_tags[tag] > remaining >= 0:
                open_tags[stack.pop().tag] -= 1
        elif tag != "hr" and not (tag in INVISIBLE_TAGS and attributes.endswith("/")):
            while (
                stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                and tag not in INVISIBLE_TAGS
            ):
                open_tags[stack.pop().tag] -= 1
            stack.append(_create_element(tag, attributes, stack[-1]))
            elements.append(stack[-1])
            open_tags[tag] += 1
    for block in blocks:
        block.element.size += len(block.text) - block.linked
    for element in reversed(elements[1:]):
        element.parent.size += element.size
    return blocks, elements


def _inherited_features(
    elements: list[Element], headline: Element | None
) -> dict[Element, frozenset[str]]:
    """Map each element to its own features plus those inherited from its ancestors."""
    headline_path = headline.lineage() if headline else []
    # The story is the smallest region that contains the headline and other text.
    story_candidates = (
        e
        for e in headline_path
        if e.size > headline.size and e.tag not in ("header", "hgroup")
    )
    story = next(story_candidates, None)
    # Names such as `has-sidebar` carry no signal on a wrapper of the headline and most of the page.
    wrappers = {
        element for element in headline_path if 2 * element.size > elements[0].size
    }
    features = {None: frozenset()}
    for element in elements:
        inherited = features[element.parent]
        names = {element.tag, *element.names}
        own_features = {f"in:{element.tag}"}
        is_site_header = "header" in names and "hint:content" not in inherited
        is_boilerplate = is_site_header or not names.isdisjoint(BOILERPLATE_WORDS)
        if is_boilerplate and element not in wrappers and element.tag != "body":
            own_features.add("hint:clutter")
        elif not names.isdisjoint(CONTENT_WORDS):
            own_features.add("hint:content")
        if element is story:
            own_features.add("in:story")
        features[element] = inherited | own_features
    return features


def extract_features(
    blocks: list[Block], elements: list[Element]
) -> list[tuple[frozenset[str], tuple[str, ...]]]:
    """Return each block's inherited features and its own text and position features."""
    headline_indices = [
        i for i, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    headline_idx = max(
        headline_indices, key=lambda i: blocks[i].element.region.size, default=None
    )
    element_features = _inherited_features(
        elements, None if headline_idx is None else blocks[headline_idx].element
    )
    has_article = any(
        element.tag in ("article", "main") and element.size for element in elements
    )
    region_sizes = Counter()
    for block in blocks:
        region_sizes[block.element.region] += len(block.text) - block.linked
    max_region_size = max(region_sizes.values(), default=0) or 1

    block_features = []
    for i, block in enumerate(blocks):
        text = block.text
        inherited = element_features[block.element]
        in_article = "in:article" in inherited or "in:main" in inherited
        relative_position = (
            "none" if headline_idx is None else (i > headline_idx) - (i < headline_idx)
        )
        own_features = (
            f"tag:{block.element.tag}",
            f"length:{min(len(text).bit_length(), 10)}",
            f"links:{-(-3 * block.linked // len(text))}",
            f"sentence:{text[-1] in '.!?'}",
            f"copyright:{'©' in text}",
            f"region:{4 * region_sizes[block.element.region] // max_region_size}",
            f"headline:{relative_position}",
            f"article:{has_article}:{in_article}:{'hint:clutter' in inherited}",
        )
        block_features.append((inherited, own_features))
    return block_features


def joints(blocks: list[Block]) -> list[int]:
    """Classify the boundary before each block: same region (0), nested (1) or separate (2)."""

    def classify_boundary(prev_region: Element, region: Element) -> int:
        if region is prev_region:
            return 0
        return 1 if region.parent is prev_region or prev_region.parent is region else 2

    regions = [block.element.region for block in blocks]
    return list(map(classify_boundary, regions[:1] + regions, regions))
