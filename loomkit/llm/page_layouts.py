"""Labelled pages for training the main-text model.

Pages are put together from common layouts: menus, site headers, sidebars,
notices, adverts, forms, reader comments and footers around an article, with the
tags and class names that sites use for them. Every part knows whether it is main
text. The words are random syllables, so a model can only learn from structure,
names and the shape of the text.
"""

from __future__ import annotations

import random

MAIN = "data-main"

# Openings of elements that hold an article; {m} marks what is main text.
ARTICLES = """<article {m}>
<article class="post" {m}>
<main {m}>
<main><article class="entry" {m}>
<div class="post-content" {m}>
<div id="content" {m}>
<div class="article-body" {m}>
<section class="story" {m}>
<div class="entry-content" {m}>
<div class="text" {m}>
<td width="70%" {m}>
<div {m}>""".splitlines()

# Openings of elements beside the article, by the kind of text that they hold.
LINKS = """<nav>
<nav class="menu">
<ul class="nav">
<div class="navbar">
<div id="menu">
<div class="breadcrumb">
<div class="related">
<div class="tags">
<div class="share social">
<aside>
<aside class="sidebar">
<div id="sidebar">
<div class="widget">
<td class="links">""".splitlines()
SENTENCES = """<header>
<div class="header">
<div class="ad">
<div class="ads">
<div class="advert">
<div class="sponsored">
<div class="promo banner">
<aside class="ad">
<aside class="note">
<div class="cookie-notice">
<div class="notice">
<div class="alert">
<div role="alert" class="consent">
<footer>
<footer class="site-footer">
<div id="footer">
<div class="copyright">""".splitlines()
COMMENTS = """<section class="comments">
<div id="comments">
<div class="comment">
<ol class="commentlist">
<div class="responses">
<article class="comment">""".splitlines()
FORMS = """<form>
<form class="search">
<form class="newsletter">
<div class="subscribe"><form>
<div class="login"><form>""".splitlines()
SYLLABLES = "ba ke lo mi nu ra se ti vo za ch ter lan dor én pré sch ung ado ción".split()


class PageMaker:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def word(self) -> str:
        return "".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4)))

    def words(self, low: int, high: int) -> str:
        return " ".join(self.word() for _ in range(self.rng.randint(low, high)))

    def prose(self, sentences: int) -> str:
        ends = self.rng.choice([".", ".", ".", ". ", "!!", " ###", ""])
        return " ".join(self.words(1, 16).capitalize() + ends for _ in range(sentences))

    def closed(self, opening: str, inside: str) -> str:
        tags = [part.split()[0].strip("<>") for part in opening.split("><")]
        return opening + inside + "".join(f"</{t}>" for t in reversed(tags))

    def article(self) -> str:
        rng, parts = self.rng, []
        if rng.random() < 0.8:
            parts.append(self.closed(rng.choice(["<h1>", "<h2>"]), self.words(1, 14)))
        for _ in range(rng.randint(1, 9)):
            text = self.prose(rng.choice([1, 1, 2, 4, 8]))
            kind = rng.random()
            if kind < 0.6:
                parts.append(f"<p>{text}</p>")
            elif kind < 0.7:
                parts.append(f"<p><b>{text}<br><p>{self.prose(2)}</p>")
            elif kind < 0.75:
                parts.append(f"<h3>{self.words(1, 6)}</h3>{text}")
            elif kind < 0.82:
                parts.append("<ul>" + "".join(f"<li>{self.words(1, 9)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.87:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.94:
                parts.append(f'<p>{text} <a href="/x">{self.words(1, 4)}</a> {self.words(1, 5)}.</p>')
            else:
                parts.append(f"<div>{text}</div>")
        return self.closed(rng.choice(ARTICLES).format(m=MAIN), "".join(parts))

    def beside(self) -> str:
        kind, rng = self.rng.random(), self.rng
        if kind < 0.4:
            links = [f'<a href="/{self.word()}">{self.words(1, 3)}</a>' for _ in range(rng.randint(2, 8))]
            listed = rng.random() < 0.6
            inside = "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>" if listed else " | ".join(links)
            return self.closed(rng.choice(LINKS), inside)
        if kind < 0.75:
            text = self.prose(rng.choice([1, 1, 2, 3]))
            opening = rng.choice(SENTENCES)
            if "foot" in opening or "copy" in opening:
                text = rng.choice(["&copy; ", "Copyright ", ""]) + f"{self.word()}.example &middot; {text}"
            return self.closed(opening, rng.choice([text, f"<p>{text}</p>", f"<span>{text}</span>"]))
        if kind < 0.9:
            posts = "".join(f"<{t}>{self.prose(rng.randint(1, 4))}</{t}>" for t in rng.choices(["p", "li", "div"], k=rng.randint(1, 4)))
            return self.closed(rng.choice(COMMENTS), posts)
        return self.closed(rng.choice(FORMS), f"<label>{self.words(1, 4)}</label><input><button>{self.word()}</button>")

    def page(self) -> str:
        before = "".join(self.beside() for _ in range(self.rng.randint(0, 4)))
        after = "".join(self.beside() for _ in range(self.rng.randint(0, 5)))
        body = before + self.article() + after
        if self.rng.random() < 0.3:
            body = self.closed('<div class="wrapper page">', body)
        return f"<!DOCTYPE html><html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>"


def labelled_pages(n: int, seed: int = 1) -> list[str]:
    """``n`` pages; elements with the attribute MAIN hold the main text."""
    maker = PageMaker(seed)
    return [maker.page() for _ in range(n)]
