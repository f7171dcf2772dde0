"""Tests for HTML parsing, using synthetic pages, many of them intentionally malformed."""

from hypothesis import given
from hypothesis import strategies as st

from cliptrail.functions.markup import challenge_rule, extract_script_content
from tests import brute_force
from tests.helpers import assert_maps, evaluate

FRAGMENTS = [
    *(
        "ver",
        "ify",
        "Select",
        "12",
        "objects",
        "SAME",
        "shape",
        "con",
        "firm",
        " ",
        " ",
        "\n",
    ),
    *(
        "&nbsp;",
        "&#x69;fy",
        "&#102irm",
        "&amp;",
        "&Tab;",
        "&#99999999;",
        "1 < 2",
        "<p>",
        "</p>",
    ),
    *(
        "<!-- verify <div id='captcha'> -->",
        "<script>'<b class=captcha>' // verify</script>",
    ),
    *("<STYLE>.captcha{}</style >", "<a title='> confirm <div id=captcha>'>", "<br/>"),
    *("<i data-class=captcha>", "<b CLASS = 'x captcha'>", "<b class=CAPTCHA>"),
    *('<button x id="captcha_close_button">', '<a id="captcha_close_button">'),
    *("<dIv id=xcaptcha>", "<divx id=captcha>"),
]


def test_extracts_first_script_element_with_matching_id(spark):
    expected = {
        '<script id="s">1</script><script id="s">2</script>': "1",
        "<SCRIPT type=x\n ID = 's' async> 1 </SCRIPT >": " 1 ",
        "<script id=s>a<b</scripts></script>": "a<b</scripts>",
        '<script title="a>b" id="s">1</script>': "1",
        '<!-- <script id="s">0</script> --><script id="s">1</script>': "1",
        "<script>'<script id=s>0'</script><script id=s>1</script>": "1",
        "<a title='<script id=s>0</script>'><script id=s></script>": "",
        '<script id="s">{"cut": ': '{"cut": ',
    }
    unmatched = [
        '<script data-id="s">0</script>',
        '<script id="S">0</script>',
        '<script id="s2">0</script>',
        "<script title=' id=s '>0</script>",
        '<div id="s">0</div>',
        '<!-- <script id="s">0</script>',
        "",
        None,
    ]
    assert_maps(
        spark,
        lambda html: extract_script_content(html, "s"),
        expected | dict.fromkeys(unmatched),
    )


def test_large_pages_are_fully_parsed(spark):
    filler = "<p class='a' id=b>text - <!-- x --></p>" * 30_000
    body = "<" * 200_000
    html = f"{filler}<script id=s>{body}</script>{filler}same shape"
    assert evaluate(spark, lambda page: extract_script_content(page, "s"), [html]) == [
        body
    ]
    assert evaluate(spark, challenge_rule, [html, "<a " * 100_000]) == [11, None]


def test_text_rules_match_within_single_text_node(spark):
    expected = {
        "<p>unVERIFYed</p>": 9,
        "<p>ver<b>ify</b></p>": None,
        "same<!-- --> shape": None,
        "Select&nbsp;3&#10;objects, then confirm": 10,
        "&amp;#99;onfirm": None,
        "&#99;onfirm": 12,
        "<p>verify</p><iframe id='x-captcha'></iframe>": 1,
        None: None,
    }
    assert_maps(spark, challenge_rule, expected)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=9), min_size=200, max_size=200
    )
)
def test_challenge_rules_match_reference_html_parser(spark, fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    assert_maps(
        spark,
        challenge_rule,
        {page: brute_force.detect_challenge_rule(page) for page in pages},
    )
