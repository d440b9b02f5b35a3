"""Pages that nest deeply or never close a tag, and cells over several rows. All markup is made up."""

import time

import pytest

from kestrel.llm.html_text import visible_text


@pytest.mark.parametrize("part", ["<a ", "<div>", "<p><span>", "<td>", "</b><i>", "<a '", "<!-"])
def test_large_odd_pages_take_linear_time(part):
    page = "start " + part * (1_000_000 // len(part))
    begin = time.process_time()
    assert visible_text(page).startswith("start")
    assert time.process_time() - begin < 30


def test_cells_over_several_rows_keep_their_columns():
    page = """<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td rowspan=2 colspan=2>g
    <tr><td>h<tr><td>i<td>j<td>k</table>"""
    assert visible_text(page).split("\n") == ["a  b  c", "   d  e", "f  g", "h", "i  j  k"]


def test_text_after_the_last_tag():
    assert visible_text("<p>one</p> a < b &amp; c <!-- never closed") == "one\n\na < b & c"
