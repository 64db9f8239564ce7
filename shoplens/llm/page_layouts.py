"""Labelled page layouts from which the page model is trained.

An element marked ``keep`` is main text with all that it holds, up to elements marked ``drop``; the
rest of a page isn't. {l}, {m}, {t}, {s} and {d} stand for a long paragraph, a sentence or two, a
title, a few words and a date; they are filled with invented words of varying length.
"""

LAYOUTS = [
    "<body><nav><ul><li><a>{s}</a></li><li><a>{s}</a></li><li><a>{s}</a></li></ul></nav><div class=ad>{m}</div>"
    "<article keep><h1>{t}</h1><p>{l}</p><p>{l}</p><p>{m}</p></article><footer>&copy; {s} &middot; {m}</footer></body>",
    "<body><header><a>{s}</a><form><input><button>{s}</button></form></header><main keep><h1>{t}</h1><p>{m}</p><h2>{s}</h2><p>{l}</p>"
    "<ul><li>{m}</li><li>{s}</li><li>{m}</li></ul><p>{l}</p></main><aside><h3>{s}</h3><p>{m}</p><a>{t}</a></aside><footer><p>{m}</p></footer></body>",
    "<body><div id=top-menu><a>{s}</a> <a>{s}</a> <a>{s}</a></div><div class=cookie-notice><p>{m}</p><button>{s}</button></div>"
    "<div class=post-content keep><h1>{t}</h1><p>{l}</p><blockquote><p>{m}</p></blockquote><p>{l}</p></div>"
    "<div id=comments><h3>{s}</h3><div class=comment><p>{m}</p></div><div class=comment><p>{l}</p></div></div><div class=footer>{m}</div></body>",
    "<body><div class=wrapper><div class=sidebar><h4>{s}</h4><ul><li><a>{t}</a></li><li><a>{t}</a></li></ul><p>{m}</p></div>"
    "<div class=entry keep><h2>{t}</h2><p>{l}</p><div class='share social' drop><a>{s}</a><a>{s}</a></div><p>{l}</p><pre>{m}</pre></div></div></body>",
    "<body><section class=banner><p>{m}</p></section><article keep><header><h1>{t}</h1><p>{m}</p></header><section><h2>{s}</h2><p>{l}</p></section>"
    "<section><h2>{s}</h2><p>{l}</p><table><tr><td>{s}</td><td>{d}</td></tr></table></section></article>"
    "<section class=comments><p>{l}</p><p>{m}</p><form><label>{s}</label><textarea>{s}</textarea></form></section></body>",
    "<body><div id=header><h1><a>{s}</a></h1></div><div id=nav><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></div><div id=content keep>"
    "<h2>{t}</h2><p>{l}</p><p>{l}</p><div class=advert drop><p>{m}</p></div><p>{m}</p></div><div id=footer><p>{m}</p></div></body>",
    "<body><div class=breadcrumbs><a>{s}</a> <a>{s}</a></div><div keep><p>{l}</p><p>{l}</p><p>{l}</p></div><div class=related><h3>{s}</h3>"
    "<p><a>{t}</a></p><p><a>{t}</a></p></div><div class=newsletter><p>{m}</p><form><input></form></div></body>",
    "<body><main><article keep><h1>{t}</h1><p>{m}</p><p>{m}</p><p>{s}</p></article><aside class=promo><p>{l}</p></aside>"
    "<section id=reader-comments><article class=comment><p>{m}</p></article><article class=comment><p>{l}</p></article></section></main></body>",
    "<body><div class=notice><p>{m}</p></div><div role=navigation><a>{s}</a><a>{s}</a></div><div role=main keep><h1>{t}</h1><p>{l}</p>"
    "<ol><li>{m}</li><li>{m}</li></ol><figure><figcaption>{m}</figcaption></figure><p>{m}</p></div><div role=contentinfo>{m}</div></body>",
    "<body><article keep><h1>{t}</h1><p>{s}</p></article><footer>{m}</footer></body>",
    "<body><nav><a>{s}</a><a>{s}</a></nav><article keep><p>{m}</p><aside drop><p>{m}</p></aside><p>{l}</p><footer drop><a>{s}</a> {s}</footer></article>"
    "<div class=sponsored><p>{l}</p></div></body>",
    "<body><div class=alert>{m}</div><div class=story-body keep><h1>{t}</h1><div>{l}</div><div>{l}</div><div>{m}</div></div>"
    "<div class='widget recent'><ul><li><a>{t}</a> {d}</li><li><a>{t}</a> {d}</li></ul></div><div class=copyright>{m}</div></body>",
    "<p keep>{m}</p>",
    "<body keep>{m}</body>",
    "<body><p keep>{l}</p><p keep>{m}</p></body>",
    "<div class=content keep><p>{m}</p><ul><li>{s}</li><li>{s}</li></ul><p>{m}</p></div><form><p>{s}</p></form>",
    "<body><div class=site-header><a>{s}</a></div><div class=sidebar><p>{l}</p></div><div class=article-body keep><h1>{t}</h1><p>{m}</p><p>{s}</p></div>"
    "<div class=comments><div class=comment><p>{l}</p></div></div></body>",
    # Pages without telling names: plain blocks, tables, single paragraphs and bare text.
    "<body><div><ul><li><a>{s}</a></li><li><a>{s}</a></li><li><a>{s}</a></li></ul></div><div keep><div>{l}</div><div>{m}</div><div>{l}</div></div>"
    "<div>&copy; {s}</div></body>",
    "<body><div><a>{s}</a> <a>{s}</a></div><div keep><h1>{t}</h1><p>{l}</p><p>{m}</p></div><div>{s}</div></body>",
    "<body><div keep>{l}</div><div keep>{m}</div><div keep>{l}</div></body>",
    "<body><div keep><h2>{t}</h2>{l}<br><br>{l}</div><div><a>{s}</a> <a>{s}</a></div></body>",
    "<body><table><tr><td><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></td><td keep><h1>{t}</h1><p>{l}</p><p>{m}</p></td></tr>"
    "<tr><td>&copy; {s}</td></tr></table></body>",
    "<body><table><tr><td><a>{s}</a><br><a>{s}</a></td><td keep>{l}<br><br>{m}</td></tr></table></body>",
    "<p keep>{s}.</p>",
    "<div keep>{l}</div>",
    "{m}",
    "{l}",
    "{s}",
    "<body keep>{l}<p>{m}</p>{l}</body>",
    # Links and short lists that belong to the article.
    "<body><nav><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></nav><article keep><h1>{t}</h1><p>{l}</p><p><a>{t}</a></p><ul><li><a>{t}</a></li>"
    "<li><a>{s}</a></li></ul><p>{m}</p></article><footer>{s}</footer></body>",
    "<body><div class=menu><a>{s}</a><a>{s}</a></div><main keep><p>{l}</p><ul><li><a>{t}</a></li><li><a>{t}</a></li><li><a>{t}</a></li></ul><p>{l}</p></main>"
    "<div class=related><ul><li><a>{t}</a></li><li><a>{t}</a></li></ul></div></body>",
    # Nothing but menus and notices.
    "<body><nav><ul><li><a>{s}</a></li><li><a>{s}</a></li></ul></nav><footer><p>{m}</p></footer></body>",
]

#: Layouts whose text outside all elements is main text.
BARE = frozenset(layout for layout in LAYOUTS if layout.startswith("{"))
