"""Small invented pages whose blocks are labelled, to train the extraction model.

``data-main="1"`` marks main text, ``data-main="0"`` everything else; a label
holds for the element and all below it that carry none of their own.
"""

PAGES = (
    """<html data-main="0"><head><title>River ferries return</title><meta charset="utf-8"></head><body>
<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/map">Map</a></li></ul></nav>
<div class="ad">Buy boots now at half the price.</div>
<article data-main="1"><h1>River ferries return after the flood</h1>
<p>The first ferry crossed the river on Monday morning with forty passengers and a brass band on board.</p>
<p>Engineers had spent <b>three weeks</b> clearing the landing stage of timber, sand and stones.</p><p>More boats follow.</p>
</article><footer>&copy; 2024 River Post. <a href="/imprint">Imprint</a></footer></body></html>""",
    """<html data-main="0"><head><title>Bread at home</title></head><body><header class="site-header"><a href="/">Kitchen notes</a>
<form class="search"><input name="q"><button>Search</button></form></header>
<div id="cookie-notice" class="notice">We use cookies to improve this page. <button>Accept</button></div>
<main data-main="1"><h1>Bread at home</h1><p>Good bread needs time more than skill, and a warm corner of the kitchen.</p>
<h2>You need</h2><ul><li>Flour, about a pound</li><li>Water and salt</li></ul>
<ol><li>Mix everything in a large bowl and cover it.</li><li>Wait until the dough has doubled in size.</li></ol>
<blockquote><p>Patience is the best yeast, my aunt used to say.</p></blockquote></main>
<section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>I tried this on Sunday and the whole family liked it very much.</p></div>
<form><textarea></textarea><button>Send</button></form></section>
<footer><p>All rights reserved. Contact the editors by letter.</p></footer></body></html>""",
    """<html data-main="0"><body><div id="top" class="header"><ul class="menu"><li><a href="/a">Start</a></li><li><a href="/b">Blog</a></li></ul></div>
<div class="wrapper"><div class="content" data-main="1"><h1>How the town clock works</h1>
<div class="post-body"><p>Every Friday two people climb the tower and wind the clock by hand.</p>
<p>The weights are as heavy as a small car, so the crank turns slowly. Nobody has ever dropped one.</p>
<pre>wind 40 turns
wait 1 minute</pre><table><tr><th>Part</th><th>Age</th></tr><tr><td>Bell</td><td>300 years</td></tr></table></div></div>
<aside class="sidebar" data-main="0"><h3>Related</h3><ul><li><a href="/c">The old bridge and its keepers</a></li><li><a href="/d">Night watch</a></li></ul>
<div class="banner">Sponsored: watches for the whole family, free delivery.</div></aside></div>
<div class="footer">Imprint, privacy, terms</div></body></html>""",
    """<html data-main="0"><body><nav>Start <a href="/x">Shop</a> <a href="/y">Help</a></nav><article class="story" data-main="1"><header><h1>A garden on the roof</h1></header>
<p>From the street nobody sees the beans, the roses and the four beehives on top of the old post office.</p>
<figure><img src="roof.jpg"><figcaption>The roof in May</figcaption></figure>
<div class="advert" data-main="0">Advertisement: garden chairs from 20 pounds</div>
<p>Water comes from a tank. It is filled by rain.</p><p>Yes.</p>
<div class="share" data-main="0"><a href="/s">Share</a> <a href="/t">Print</a></div></article>
<div class="newsletter"><form><p>Get our letter every week.</p><input><button>Subscribe</button></form></div>
<div class="reader-comments"><ul><li>What a lovely place, I would like to see it one day soon.</li><li>Great!</li></ul></div></body></html>""",
    """<html data-main="0"><head><title>Notes</title></head><body><div class="popup">Turn on messages?</div><article data-main="1"><h1>Notes on a quiet winter</h1>
<p><b>Snow came late this year.</b> The lake froze in a single night and the children found their skates.<br>
<p>By March everything was green again, and the boats went back into the water.</article>
<div class="related"><h4>More stories</h4><p><a href="/1">A loud summer by the sea with friends</a></p></div><footer>Text and pictures by the village school.</footer></body></html>""",
    """<html data-main="0"><body><header><h2>The Lantern</h2><p>News from the harbour since 1901.</p></header>
<nav class="breadcrumb"><a href="/">Start</a> <a href="/sea">Sea</a></nav><div class="cookie-banner"><p>This page stores cookies. You can refuse them at any time.</p></div>
<article data-main="1"><h1>The last lamp keeper</h1><p>She climbs ninety steps every evening, although the lamp has worked by itself for years.</p>
<p>Somebody has to greet the ships, she says.</p><h2>Visitors</h2><p>On Sundays the door is open.</p></article>
<div class="comments"><p>My uncle was a keeper too, and he told the same stories at dinner.</p><p>Wonderful.</p><p>When does the boat leave on Sundays?</p></div>
<div class="sidebar"><p>Most read this week</p><p>Subscribe for less than a coffee.</p></div><footer><p>Printed on the pier.</p></footer></body></html>""",
    """<html data-main="0"><body><div class="notice"><p>The office is closed on Friday.</p></div><div class="login"><form><p>Name and password</p><input><button>Log in</button></form></div>
<article data-main="1"><h1>Kites over the dunes</h1><p>More than two hundred kites rose from the beach when the wind finally turned.</p><ul><li>Bring a jacket</li><li>Leave the dog at home</li></ul>
<p>The smallest was made from a bread bag.</p></article><section class="comments"><div class="comment"><p>We came by train and stayed until it was dark.</p></div>
<div class="comment"><p>My kite is still in the tree.</p></div></section><aside><p>Try our other pages about the coast and its birds.</p></aside>
<div class="ad"><p>Strong string, light frames, fair prices.</p></div><div class="promo"><p>Win a weekend by the sea.</p></div><div class="footer"><p>Written by volunteers.</p></div></body></html>""",
)
