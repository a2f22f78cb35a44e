"""Small made-up pages that teach the main-text classifier which blocks belong to the article.

``+12`` stands for a block of 12 words that belongs to the main text, ``-12`` for one that does
not.  A page needs no head or body tags.
"""

LABELLED_PAGES = [
    "<nav><ul><li><a>-1</a></li><li><a>-1</a></li><li><a>-2</a></li></ul></nav><div class=ad>-9</div>"
    "<article><h1>+7</h1><p>+12</p><p>+45</p><p>+3</p><p>+80</p></article><footer>-8</footer>",
    "<header><h1>-3</h1><p>-12</p></header><main><h1>+9</h1><p>+60</p><h2>+4</h2><p>+1</p><ul><li>+6</li><li>+8</li></ul>"
    "<p>+33</p></main><aside><h3>-2</h3><p>-25</p><a>-6</a></aside><footer><a>-2</a><p>-30</p></footer>",
    "<div id=top-menu><a>-1</a><a>-1</a></div><div class=content><h1>+6</h1><p>+28</p><p>+2</p><p>+51</p>"
    "<div class=comments><h3>-1</h3><p>-22</p><p>-41</p></div></div><div class=sidebar><p>-18</p><a>-7</a></div>",
    "<div class=cookie-notice>-24</div><article><header><h1>+8</h1><p>+5</p></header><p>+38</p><blockquote>+15</blockquote>"
    "<p>+9 <a>-3</a></p><form><label>-3</label><p>-14</p></form><p>+20</p></article><section id=comments><p>-35</p><p>-4</p></section>",
    "<table><tr><td><a>-2</a></td><td><a>-1</a></td></tr></table><h1>+6</h1><p>+42</p><p>+18</p><p>+65</p><p>+31</p>"
    "<div><a>-3</a> <a>-4</a></div><p>-4</p>",
    "<div><a>-1</a> <a>-1</a> <a>-1</a></div><div><h2>+5</h2>+55</div><div>+70</div><div>+24</div><div><a>-5</a></div><div>-3</div>",
    "<article><h1>+4</h1><p>+6</p></article><footer><p>-45</p></footer>",
    "<article><p>+1</p></article><div class=newsletter><p>-50</p></div><div><a>-8</a></div><div>-2</div>",
    "<main><p>+90</p><p>+14 <a>+2</a></p><p>+14</p><nav><a>-2</a><a>-2</a></nav></main><p>-5</p>",
    "<div>-40</div><article><p>+2</p><p>+1</p><p>+130</p><p>+1</p><p>+11</p><p>+1</p><p>+9</p></article><div>-60</div><div>-12</div>",
    "<div>-15</div><div class=post><p>+25</p><p>+1</p><p>+70</p><p>+10</p><p>+1</p><p>+55</p><p>+3</p></div><div>-90</div><div>-2</div>",
    "<article><h1>+5</h1><p>+2</p><p>+160</p><p>+4</p><p>+1</p><p>+210</p><ul><li><a>+4</a></li><li><a>+6</a></li></ul></article><div>-30</div>",
    "<nav><a>-2</a></nav><article><h1>+6</h1><p>+20</p><p>+3</p></article>",
    "<article><p>+40</p></article>",
    "<article><p>+1</p><p>+5</p></article>",
    "<h1>+6</h1><p>+64</p><p>+37</p>",
    "<div>-3</div><div>-6</div><h1>+7</h1><p>+75</p><p>+120</p><p>+48</p><p>+95</p><div>-5</div><div>-2</div>",
    "<div class=content-sidebar-wrap><main><h1>+6</h1><p>+30</p><p>+2</p><p>+45</p></main><div class=sidebar><p>-20</p><a>-4</a></div></div>",
    "<form id=page><nav><a>-1</a><a>-2</a></nav><article class='post tag-social'><h1>+5</h1><p>+40</p><p>+3</p><p>+26</p></article><footer>-9</footer></form>",
    "<nav><a>-2</a><a>-1</a></nav><article><h1><a>+6</a></h1><p><a>+9</a> +2</p><p>+50</p><h2><a>+4</a></h2><p>+3 <a>+20</a></p>"
    "<ul><li><a>+2</a></li><li><a>+1</a></li><li><a>+3</a></li></ul><p>+31</p></article><div class=related><h2>-2</h2><a>-7</a></div>",
    "<div class=menu><a>-1</a><a>-2</a></div><main><ul><li><a>+2</a></li><li><a>+2</a></li></ul><p><a>+14</a></p><p><a>+1</a></p></main><p><a>-4</a></p>",
    "<div><a>-2</a></div><div><h1>+4</h1></div><div>+40</div><div><h2>+2</h2></div><div>+25</div><div>-2</div>",
    "<div><h1>+5</h1></div>",
    "<div><a>-1</a><a>-3</a></div><div><h1>+8</h1></div><div><p>+12</p><p>+70</p></div><div>-6</div>",
]
