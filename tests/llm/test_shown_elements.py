"""Elements that browsers show. The markup here is made up for the tests."""

from kestrel.llm import html_text


def test_open_dialogs_and_text_hidden_from_screen_readers_only():
    page = '<p aria-hidden="true">seen</p><dialog open>asked</dialog><dialog>closed</dialog><dialog class="a">shut</dialog><p hidden>gone</p><dialog open>again</dialog>'
    assert html_text.visible_text(page).split() == ["seen", "asked", "again"]
