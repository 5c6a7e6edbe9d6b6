"""Hand-written patent pages for extraction tests.

The pages, numbers, names and texts are made up for the tests; they follow
the markup the extraction rules read, with one US and one Dutch page.
"""

US = '''<html><head><title>US1000404 - Hinged lid</title></head><body>
<h1 id="title"> Hinged lid; improved </h1>
<a href="#patentCitations">Patent citations (3)</a><a href="#citedBy">Cited by (12)</a>
<div class="abstract style-scope patent-text"> A lid;light &amp; strong; </div>
<div class="legal-status style-scope application-timeline">Status</div>
<span class="title-text style-scope application-timeline"> Active </span>
<patent-text name="description"><p>First;</p><p>Second;</p></patent-text>
<section id="claims"><h3>Claims (2)</h3>
<patent-text name="claims">1. A lid;2. A hinge.</patent-text></section>
<h3 id="patentCitations">Patent Citations</h3>
<div class="responsive-table">
<div class="tr">Publication number</div>
<div class="tr"><span class="td">US 11A *</span><span class="td">x</span><span class="td">1990-02-03</span><span class="td"> Acme </span><span class="td">Lid</span></div>
<div class="tr"><span class="td">EP22B1 †</span><span class="td">x</span><span class="td">1995-06-07</span><span class="td"></span><span class="td">Pin</span></div>
<div class="tr">Family To Family Citations</div>
<div class="tr"><span class="td">JP33A ‡</span><span class="td">x</span><span class="td">2000-01-02</span><span class="td">Kobo</span><span class="td">Cap</span></div>
</div>
<h3 id="citedBy">Cited By</h3>
<div class="responsive-table">
<div class="tr">Publication number</div>
<div class="tr"><span class="td">US44B2</span><span class="td">x</span><span class="td">2015-08-09</span><span class="td">Boxco</span><span class="td">Box</span></div>
</div>
<h3 id="nplCitations">Non-Patent Citations</h3>
<div class="responsive-table"><div class="tr">Title</div><div class="tr">Doe, "Lids", 1988 *</div></div>
<div class="footer"></div></body></html>'''
NL = '''<html><head><title>NL2000001 - Lid</title></head><body>
<h1 id="title">Lid</h1>
<description>
<p><span class="notranslate style-scope patent-text"><span>Eerste.</span>First.</span></p>
<p><span class="notranslate style-scope patent-text"><span>Tweede.</span> Second.</span></p>
</description>
<section id="claims">
<claim><span class="notranslate style-scope patent-text"><span>1. Een deksel;</span> 1. A lid; </span></claim>
<claim><span class="notranslate style-scope patent-text"><span>2. Een scharnier.</span>2. A hinge.</span></claim>
<claim>3. Onvertaald.</claim>
</section>
<div class="footer"></div></body></html>'''
