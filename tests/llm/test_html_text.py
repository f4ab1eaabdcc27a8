"""Pages that leave out end tags or put the article in unusual places; all pages are made up."""

from time import perf_counter

from churnlens.llm.html_text import extract_text

MENU = "<nav><a>Home</a><a>News</a></nav>"
PARAGRAPHS = [f"The {name} team met on Monday, and it agreed to mend the bridge before the winter comes." for name in
              ("first", "second", "third", "fourth")]
STORY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
COMMENTS = "".join(f"<article><p>Reader {i} says that this is all wrong, as usual, and that nobody listens.</p></article>"
                   for i in range(12))


def test_body_ends_an_unclosed_head():
    page = f"<html><head><title>T</title><style>p {{}}</style><body>{MENU}<article>{STORY}</article></body>"
    assert extract_text(page).split("\n") == PARAGRAPHS
    assert extract_text(f"<head><title>T</title><div>{STORY}</div>").split("\n") == PARAGRAPHS


def test_a_form_around_the_page_keeps_its_article():
    controls = "<label>Search</label><select><option>All</option></select><button>Go</button>"
    page = f"<body><form action='/'>{controls}{MENU}<div>{STORY}</div></form></body>"
    assert extract_text(page).split("\n") == PARAGRAPHS
    small = f"<body><article>{STORY}<form><p>Write to us, please, with your name.</p></form></article></body>"
    assert extract_text(small).split("\n") == PARAGRAPHS


def test_comments_marked_up_as_articles_are_left_out():
    for page in (f"<main>{STORY}<div id='comments'>{COMMENTS}</div></main>",
                 f"<article>{STORY}</article><section class='list comments'>{COMMENTS}</section>",
                 f"<main>{STORY}{COMMENTS.replace('<article>', '<article class=comment>')}</main>"):
        assert extract_text(f"<body>{MENU}{page}</body>").split("\n") == PARAGRAPHS


def test_unclosed_cells_stay_side_by_side():
    rows = "<tr><td>A cell with some words, and a stop." * 10_000
    started = perf_counter()
    lines = extract_text(f"<body><table>{rows}</table></body>").split("\n")
    assert len(lines) == 10_000 and perf_counter() - started < 5
    nested = "<table><tr><td>Outer one.<table><tr><td>Inner one.<td>Inner two.</table>Outer end.<td>Outer two.</table>"
    assert extract_text(nested).split("\n") == ["Outer one.", "Inner one.", "Inner two.", "Outer end.", "Outer two."]
