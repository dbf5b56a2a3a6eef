"""Content and boilerplate hints from HTML tags, class and id names, and common phrases.

Hints are features, not rules. Pages may omit them or use them for other purposes, so the
classifier learns how reliable each one is.
"""

import re
from functools import reduce
from operator import or_

BOILERPLATE_HINTS = (
    "aside",
    "header",
    "form",
    "advert",
    "furniture_name",
    "vague_name",
    "comments",
)
CONTENT_HINTS = ("article", "main", "content_name")
HINT_FLAGS = {
    hint: 1 << bit for bit, hint in enumerate(BOILERPLATE_HINTS + CONTENT_HINTS)
}


def _flags_by_word(**words_by_hint: str) -> dict[str, int]:
    return {
        word: HINT_FLAGS[hint]
        for hint, words in words_by_hint.items()
        for word in words.split()
    }


# Semantic HTML elements and ARIA roles.
_ROLE_FLAGS = _flags_by_word(
    aside="nav aside footer menu dialog alertdialog navigation complementary contentinfo search",
    header="header banner",
    form="form fieldset label",
    vague_name="address alert status",
    article="article",
    main="main",
)
# Keywords commonly used in class and id attributes to name page sections.
_NAME_FLAGS = _flags_by_word(
    header="header masthead",
    advert="ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo",
    furniture_name="""nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
        topbar footer foot copyright sidebar recommended share sharing cookie cookies consent gdpr
        popup modal newsletter subscribe signup login paywall related social notice alert banner""",
    vague_name="widget side aside legal search discussion",
    comments="comment comments commentlist reply replies respond disqus",
    content_name="main content article post entry story",
)
# Keywords in comment section headings, in English, German, French and Spanish.
_COMMENTS = r"comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?"
_REACTIONS = (
    rf"{_COMMENTS}|responses?|thoughts?|reactions?|reviews?|discussion|conversation|readers?"
    r"|antworten|gedanken|réponses?|réactions?|respuestas?"
)
_REACTION_WORD = re.compile(rf"\b(?:{_REACTIONS})\b", re.I)
_COMMENTS_HEADING = re.compile(
    rf"(?:(?:\S++ )?(?:a|all|your|user|readers?'?|recent|top|einen|un) )?(?:{_COMMENTS})\W*+$"
    rf"|(?:\d[\d,.]*+|no|one) (?:{_REACTIONS})(?:\W*+$| (?:on|to|so far|zu|sur|à|en|a)\b)"
    rf"|(?:\S++ )?(?:{_REACTIONS})\W++\d++\W*+$"
    r"|join the (?:conversation|discussion)|have your say",
    re.I,
)
_ADVERT_LABEL = re.compile(
    r"\W*+(advertisement|sponsored|anzeige|publicité|publicidad)\W*+", re.I
)

# Modifier classes such as "has-sidebar" or "comments-open" do not identify an element's role.
_MODIFIER_NAME = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b\w++-(?:open|closed|free)\b"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_NAME_LENGTH = 200
_BOILERPLATE_NAME_MASK = (
    HINT_FLAGS["header"]
    | HINT_FLAGS["advert"]
    | HINT_FLAGS["furniture_name"]
    | HINT_FLAGS["comments"]
)


def flags_for_role(role: str) -> int:
    """Return the hint flags for an HTML tag or ARIA role."""
    return _ROLE_FLAGS.get(role, 0)


def _split_name(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(name)]


def flags_for_name(name: str) -> int:
    """Return the combined hint flags for the words in a class or id attribute."""
    return reduce(
        or_,
        (
            _NAME_FLAGS.get(part, 0)
            for part in _split_name(_MODIFIER_NAME.sub("", name))
        ),
        0,
    )


def flags_for_id_and_heading(element_id: str, heading: str) -> int:
    """Return the hint flags for an element's id and opening heading.

    A boilerplate-like id that is a slug of the heading is ambiguous, as it may just name a topic.
    """
    flags = flags_for_name(element_id)
    if len(heading) > _MAX_NAME_LENGTH:
        return flags
    if flags & _BOILERPLATE_NAME_MASK and _split_name(element_id) == _split_name(
        heading
    ):
        flags = HINT_FLAGS["vague_name"]
    return flags | HINT_FLAGS["comments"] * bool(_COMMENTS_HEADING.match(heading))


def comments_cue(heading: str) -> int:
    """Return 2 for a standard heading such as "3 Comments", 1 for a keyword match only, else 0."""
    return (
        2
        if _COMMENTS_HEADING.match(heading)
        else int(bool(_REACTION_WORD.search(heading)))
    )


def wording_cue(text: str) -> int:
    """Return 2 for a standalone advert label, 1 for text with a copyright mark, else 0."""
    return (
        2
        if _ADVERT_LABEL.fullmatch(text)
        else int("©" in text or text.startswith("Copyright"))
    )
