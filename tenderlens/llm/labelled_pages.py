"""Synthetic labelled pages used to train the default block classifier.

Pages consist of placeholder text of typical lengths in common layouts. The classifier uses only
structural features, never the words themselves. The last layouts have no semantic markup, forcing
it to learn from word counts and link densities alone. The first have misleading classes and ids.
"""

import re
from random import Random

LAYOUTS = (
    "<nav>{links}</nav><div class=entry-title>{title}</div><div class=content>{body}</div>"
    "<div class=related>{links}</div><footer>{blurb}</footer>",
    "<nav>{links}</nav><div class=post-title>{title}</div><div>{body}</div><aside>{blurb}</aside>",
    "<article>{article}<section id=related-work>{section}</section>{body}"
    "<div class=related>{heading}{links}{short}</div></article><div class=notice>{note}</div>",
    "<div class=consent>{note}</div><main>{article}<div id=social-impact>{section}</div></main>",
    "<header>{short}<nav>{links}</nav></header>"
    "<main><article>{article}</article><section id=comments>{comments}</section></main>"
    "<aside>{blurb}</aside><footer>{blurb}</footer>",
    "<div class=cookie-notice>{blurb}</div><nav>{links}</nav><div class=ad>{blurb}</div>"
    "<article>{article}<footer>{short}</footer></article><footer>{blurb}</footer>",
    "<div>{blurb}{links}</div><div>{blurb}</div><article>{article}</article>"
    "<div>{heading}{blurb}{blurb}</div><div>{links}{short}</div>",
    "<nav>{links}</nav><main>{article}{links}</main><div>{blurb}</div><form>{short}</form>",
    "<div id=header>{short}{links}</div>"
    "<div class=post>{article}<div class=share>{links}</div></div>"
    "<div class=comments>{comments}</div><div id=sidebar>{heading}{links}</div><div>{short}</div>",
    "<div class=menu>{links}</div><div>{article}</div><div class=sidebar>{heading}{blurb}</div>"
    "<div class=comments>{comments}</div><div class=footer>{blurb}</div>",
    "<div>{short}{links}</div><div>{article}</div>"
    "<div>{links}{short}{links}</div><div>{short}</div>",
    "<table><tr><td>{links}{heading}{links}<td>{article}<tr><td>{links}{short}{short}</table>",
    "{article}",
)


def generate_labelled_pages(
    pages_per_layout: int = 60, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` training pairs for each layout."""
    rng = Random(seed)
    return [
        _generate_page(layout, rng)
        for layout in LAYOUTS
        for _ in range(pages_per_layout)
    ]


def _generate_page(layout: str, rng: Random) -> tuple[str, str]:
    def repeat_word(word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * rng.randint(min_words, max_words))

    def make_links() -> str:
        items = (
            f"<li><a href=/>{repeat_word('link', 1, 7)}</a>"
            for _ in range(rng.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def sample_tags(max_tags: int) -> list[str]:
        count = rng.randint(1, max_tags)
        return rng.choices(("p", "li", "h2", "blockquote"), (9, 1, 2, 1), k=count)

    def make_block(tag: str, word: str) -> tuple[str, str]:
        is_long = tag in ("p", "blockquote") and rng.random() < 0.75
        plain = repeat_word(word, 10, 150) if is_long else repeat_word(word, 1, 12)
        linked = repeat_word(word, 1, 8) if rng.random() < 0.2 else ""
        if tag in ("h1", "h2") and rng.random() < 0.2:
            plain, linked = "", plain
        return (
            f"<{tag}>{plain} <a href=/>{linked}</a></{tag}>",
            f"{plain} {linked}".strip(),
        )

    boilerplate = {
        "links": make_links,
        "heading": lambda: f"<h3>{repeat_word('other', 1, 4)}</h3>",
        "short": lambda: f"<p>{repeat_word('other', 1, 9)}</p>",
        "note": lambda: f"<p>{repeat_word('other', 5, 45)}</p>",
        "blurb": lambda: "".join(make_block(tag, "other")[0] for tag in sample_tags(3)),
        "comments": lambda: f"<article><h4>name</h4><p>{repeat_word('other', 2, 150)}</article>"
        * 2,
    }

    main_blocks = []

    def make_content(tags: list[str]) -> str:
        fragments = []
        for tag in tags:
            html, text = make_block(tag, "main")
            fragments.append(html)
            main_blocks.append(text)
            if rng.random() < 0.05:
                fragments.append(f"<div class=advert>{boilerplate['blurb']()}</div>")
        return "".join(fragments)

    def make_section() -> str:
        heading = repeat_word("main", 1, 4)
        paragraphs = [repeat_word("main", 50, 150) for _ in range(rng.randint(1, 4))]
        main_blocks.extend([heading, *paragraphs])
        return f"<h2>{heading}</h2>" + "".join(f"<p>{text}</p>" for text in paragraphs)

    generators = {
        **boilerplate,
        "article": lambda: make_content(["h1"] * (rng.random() < 0.8) + sample_tags(9)),
        "title": lambda: make_content(["h1"]),
        "body": lambda: make_content(sample_tags(9)),
        "section": make_section,
    }
    return re.sub(
        r"\{(\w+)\}", lambda match: generators[match[1]](), layout
    ), "\n\n".join(main_blocks)
