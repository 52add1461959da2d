"""Pages, token counts, vocabulary pieces and chat windows: exact expected texts and round trips."""

import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from campuslake.llm import chat, page_text, queries, subword_pieces, token_counts

ODD_TEXTS = [
    "", " ", "a  b ", "\n\nline\tbreak\r\n", "é 𝄞 ﬁ Ａ", "aaaaaaa aaaa", "日本語のテキスト、テスト。", "----===== ===    x", "<s></s> <unk>",
    "includegraphics representation's", "word " * 9_000, "x" * 30_000 + " y", " " * 45_000, "<0x0A>",
]


def test_article_blocks():
    # Made-up page with unclosed elements and page furniture inside the article.
    source = """<!DOCTYPE html><html><head><title>No</title><script>if (a<b) "</p>"</script></head><body><header>Top</header>
    <nav><ul><li>Menu</ul></nav><article><h1>A &amp; B</h1><p>One <b>two<br>three<p>Four&nbsp; five
    six</p><div class="ad-slot">Buy</div><form>Name</form><ul><li>x<li>y</ul><section id=comments><p>Nice!</p></section>
    <!-- <p>gone</p> --></article><div>Outside</div><footer>End</footer>"""
    assert page_text.Page(source).text(set()) == "A & B\n\nOne two three\n\nFour five six\n\nx\n\ny"


@pytest.mark.parametrize(("source", "text"), [
    ('<article class="post tag-search"><p>Story</p><div class="share">Share</div></article><div class="promo">Buy</div>', "Story"),
    ('<div class="has-sidebar"><article><p>Story</p></article><div class="sidebar">Links</div></div>', "Story"),
    ('<div class="with-header"><main id="search"><div class="has-sidebar"><article>Story</article></div></main></div>', "Story"),
    ('<div role="main" class="notice">Story</div>', "Story"),
    ('<article class="promo">One</article><article class="comments-open">Two</article>', "One\n\nTwo"),
    ('<article>Story</article><div class="related"><article>Other</article></div><article class="comment-body">Nice</article>', "Story"),
    ('<main><p>Story</p><section id="comments"><article>Nice</article></section></main>', "Story"),
    ('<article><p class="x"">Story</p><p class="y"">More</p></article>', "Story\n\nMore"),
    ('<article><p title=it\'s>One</p><p data-id="comments" title=">">Two</p></article>', "One\n\nTwo"),
    ('<article><p class="related-work">A</p><p class="social-science">B</p><p class="image-notice">C</p></article>', "A\n\nB\n\nC"),
    ('<article><p>Story</p><div class="share-buttons">Share</div></article><p>continues</p><p class="ad">Buy</p>', "Story\n\ncontinues"),
])
def test_words_do_not_remove_the_article(source, text):
    # Made-up pages whose classes and ids name parts beside the article.
    assert page_text.Page(f"<body>{source}</body>").text(set()) == text


def test_templates_are_learned_per_host(spark):
    def page(i, site):
        return f"<body><div><p>{site} welcomes you</p></div><div><p>Story {i} of {site}</p><p>Shared words</p></div></body>"

    rows = [(i, f"https://{site}.example/{i}", page(i, site)) for i, site in enumerate(["a"] * 12 + ["b"] * 3)]
    copies = [(100 + i, "http://c.example/", page(7, "c")) for i in range(15)]
    odd = [(200, None, None), (201, "nowhere", ""), (202, "http://a.example/x", "plain &lt;text")]
    frame = spark.createDataFrame(rows + copies + odd, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r["page_id"]: r["text"] for r in page_text.extract_main_text(frame).collect()}
    assert found[3] == "Story 3 of a"
    assert found[13] == "b welcomes you\n\nStory 13 of b\n\nShared words"
    assert found[105] == "c welcomes you\n\nStory 7 of c\n\nShared words"
    assert (found[200], found[201], found[202]) == ("", "", "plain <text")
    assert page_text.extract_main_text(frame.limit(0)).count() == 0


def test_templates_go_beside_a_marked_article(spark):
    """A box with other text on every page goes by its tags and names, a story's plain paragraphs stay."""
    # Made-up pages; the teasers and links differ from page to page.
    def page(i):
        links = "".join(f'<li><a href="/{i + k}">Topic {i + k}</a></li>' for k in range(i % 3 + 2))
        return (
            f'<body><ul>{links}</ul><article><p>Story {i}</p><p>Shared words</p></article><p>goes on {i}</p>'
            f'<div class="more"><p>Teaser {i}</p></div><p>All rights reserved</p></body>'
        )

    rows = [(i, "http://a.example/", page(i)) for i in range(12)] + [(None, "http://a.example/", page(12)), (90, "http://b.example/", page(13))]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts.pop(90) == "Story 13\n\nShared words\n\ngoes on 13\n\nTeaser 13\n\nAll rights reserved"
    assert texts == {i if i < 12 else None: f"Story {i}\n\nShared words\n\ngoes on {i}" for i in range(13)}


@pytest.mark.parametrize("source", ["a <b " * 200_000, "<div>" * 150_000 + "deep", '<p a="' * 150_000, "<!--" * 200_000, "<p>a</i>" * 120_000], ids=["no end", "nested", "open quotes", "comments", "stray ends"])
def test_broken_pages_take_time_in_proportion(source):
    start = time.process_time()
    page = page_text.Page(source)
    page.subtrees()
    page.text({1})
    assert time.process_time() - start < 20


@pytest.mark.parametrize("extra", [
    '<article class="comment-body">Nice {}</article>', "<script>'<main>{}</main>'</script>", "<!-- <main>{}</main> -->", "<aside><article>{}</article></aside>",
])
def test_templates_go_where_no_article_counts(spark, extra):
    # Made-up pages with an element in their source that looks like a marked article.
    rows = [(i, "http://a.example/", f"<body><div>Welcome</div><p>Story {i}</p>{extra.format(i)}</body>") for i in range(12)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"Story {i}" for i in range(12)}


def test_a_section_menu_on_a_large_host_is_a_template(spark):
    # Made-up host on which one page in 200 has the menu.
    menu = "<div>Section menu</div>"
    rows = [(i, "http://a.example/", f"<body>{menu * (i % 200 == 0)}<p>Story {i}</p></body>") for i in range(2_400)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"Story {i}" for i in range(2_400)}


def test_token_counts_equal_the_library(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (99, None)], "doc_id long, text string")
    library = token_counts.sentencepiece_model(queries.tokenizer_path())
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, queries.tokenizer_path()).collect()}
    assert [found[i]["n_tokens"] for i in range(len(ODD_TEXTS))] == [len(library.encode(t)) for t in ODD_TEXTS]
    assert (found[99]["n_tokens"], found[99]["n_bytes"], found[4]["n_bytes"]) == (0, 0, len(ODD_TEXTS[4].encode()))
    from tokenizers import Tokenizer

    path = queries.tokenizer_path("byte_bpe_50k.json")
    other = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert other[9] == len(Tokenizer.from_file(path).encode(ODD_TEXTS[9], add_special_tokens=False).ids)


def test_pieces_equal_the_library_and_decode(spark, sf001):
    model = queries.tokenizer_path()
    library = token_counts.sentencepiece_model(model)
    texts = ODD_TEXTS + [r["text"] for r in queries.table(spark, sf001, "documents").select("text").collect()]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    rows = subword_pieces.decode_pieces(subword_pieces.encode_pieces(docs, model), model).collect()
    found = {r["doc_id"]: r for r in rows}
    assert all(found[i]["piece_ids"] == library.encode(t) and found[i]["text"] == t for i, t in enumerate(texts))
    assert (found[-1]["piece_ids"], found[-1]["text"]) == ([], "")


@pytest.mark.parametrize("exact", [False, True])
def test_windows_of_several_turns_keep_to_the_budget(spark, data_root, exact):
    model = token_counts.sentencepiece_model(queries.tokenizer_path())
    turns = queries.table(spark, f"{data_root}/sf0.1", "conversations").toPandas()
    turns["tokens"] = [len(model.encode(f"<|turn|>{role}<|text|>{text}<|end|>")) for role, text in zip(turns["role"], turns["text"], strict=True)]
    windows = chat.chat_windows(spark.createDataFrame(turns), 900, 150, "tokens" if exact else None).select("text").collect()
    several = [len(model.encode(r["text"])) for r in windows if r["text"].count("<|end|>") > 1 + r["text"].startswith("<|turn|>system")]
    assert max(several) <= 900 and len(several) > 500 and (not exact or max(several) > 800)


@pytest.mark.parametrize(("budget", "history"), [(240, 80), (4_096, 512)])
def test_chat_windows_read_back(spark, budget, history):
    # Made-up turns, some of which contain the template's own control strings.
    rng = random.Random(10)
    rows = []
    for conv in range(40):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randrange(1, 30)
        rows += [(conv, t, r, "".join(rng.choices(["<|end|>", "<\\|", "\\", "<", "|", "word ", "é𝄞", "\n"], k=rng.randrange(40)))) for t, r in enumerate(roles)]
    rows += [(50, None, None, None), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice"), (51, 0, "system", "alone")]
    rows += [(None, 0, "system", "nameless"), *((None, t, "assistant", f"answer {t} " * 5) for t in range(1, 9))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("clash"))
    windows = chat.chat_windows(frame, budget, history)
    found = {r["conv_id"]: r for r in chat.conversation_digests(windows).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        got = found[conv]
        assert (got["n_turns"], got["loss_chars"]) == (len(turns), len(learned))
        assert got["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert got["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    if budget < 300:
        assert windows.where("repeated > 0").count() > 20
    assert chat.chat_windows(frame.limit(0)).count() == 0
