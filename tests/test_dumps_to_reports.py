"""From dump files and a target text to a ranking, and from its CSV file to the reports."""

from kindred.operators.corpus import FORUM_COLUMNS
from kindred.plans import exports, forum, ingest, qa

# Made up for the test: three sites with one user and post each; the last is a meta site.
TEXTS = {"wellness.example.org": ("ann, b", "sleep walking garden"), "woodcraft.example.org": ("ben", "chisel oak garden"),
         "woodcraft.meta.example.org": ("cy", "sleep sleep sleep")}


def write_dumps(root):
    for host, (name, text) in TEXTS.items():
        folder = root / f"{host}.7zFOLDER"
        folder.mkdir(parents=True)
        (folder / "Users.xml").write_text(f'<users>\n  <row Id="1" DisplayName="{name}" />\n</users>\n')
        (folder / "Posts.xml").write_text(f'<posts>\n  <row Id="5" OwnerUserId="1" Body="&lt;p&gt;{text}&lt;/p&gt;" />\n</posts>\n')
        (folder / "Comments.xml").write_text('<comments>\n  <row Id="7" PostId="5" UserId="1" Text="nails" />\n</comments>\n')


def test_dumps_and_a_text_file_give_a_ranking_and_its_reports(spark, tmp_path):
    write_dumps(tmp_path / "dumps")
    (tmp_path / "target.txt").write_text("sleep\nwalking\n")
    tables, reports = str(tmp_path / "tables"), str(tmp_path / "reports")
    ingest.ingest_qa_dumps(spark, str(tmp_path / "dumps"), tables)
    assert ingest.load_targets(spark, str(tmp_path / "target.txt"), tables).count() == 2

    ranking = qa.qa_site_scores_export(spark, tables, out_dir=str(tmp_path / "ranking")).orderBy("rank").collect()
    assert [(r.username, r.site) for r in ranking] == [("ann, b", "wellness"), ("ben", "woodcraft")]
    assert ranking[0].score > 0.5 and ranking[1].score == 0
    assert [r.username for r in qa.qa_author_match(spark, tables, sites=["woodcraft"]).collect()] == ["ben"]

    ingest.load_ranking(spark, str(tmp_path / "ranking" / "ranking_csv"), reports, with_site=True)
    report = exports.site_report(spark, reports, export_id=1).collect()
    assert [(r.rank, r.username, r.score, r.site) for r in report] == [(1, "ann, b", ranking[0].score, "wellness")]
    links = exports.outreach_links(spark, reports, threshold=-1.0).collect()
    assert sorted(r.username for r in links) == ["ann, b", "ben"]


def test_only_chosen_sites_are_loaded(spark, tmp_path):
    write_dumps(tmp_path / "dumps")
    summary = ingest.ingest_qa_dumps(spark, str(tmp_path / "dumps"), str(tmp_path / "tables"), sites=["wellness"])
    assert {(r.site, r.rows_accepted) for r in summary.collect()} == {("wellness.example.org", 1)}


def test_loaded_comments_feed_the_forum_jobs(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    # Made up for the test: one comment in two captures.
    line = '{"comment_id": "a1", "author": "ann", "body": "oak", "community": "wood", "created_utc": 1, "retrieved_on": %d}\n'
    (tmp_path / "dumps" / "part.json").write_text(line % 2 + line % 3)
    ingest.ingest_comment_dumps(spark, str(tmp_path / "dumps"), str(tmp_path / "tables"))
    rows = forum.forum_comment_current(spark, str(tmp_path / "tables"))
    assert rows.columns == [c for c in FORUM_COLUMNS if c != "score_hidden"]
    assert [(r.comment_id, r.body) for r in rows.collect()] == [("a1", "oak")]


def test_rows_load_however_they_are_laid_out(spark, tmp_path):
    folder = tmp_path / "dumps" / "wellness.example.org.7zFOLDER"
    folder.mkdir(parents=True)
    # Made up for the test: rows that share a line, span lines, hold signs of markup, or are commented out.
    (folder / "Users.xml").write_bytes(b"""<?xml version='1.0'?><users><row Id="1" DisplayName="a > b"/><row Id='2'
  DisplayName='say "hi" -->'
/><!-- <row Id="3"/> > <row Id="4"/> --><row
Id="5" DisplayName="line&#xA;kept\r\nspace/"></row><!-- no row --><row/><rows Id="6"/><row Id="7" DisplayName=""/></users>""")
    for name in ("Posts", "Comments"):
        (folder / f"{name}.xml").write_text(f"<{name}/>")
    for size in ("128m", "40b"):  # the second cuts the file into many tasks
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        out = str(tmp_path / size)
        counts = ingest.ingest_qa_dumps(spark, str(tmp_path / "dumps"), out).collect()
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [(r.site, r.rows_accepted, r.rows_rejected) for r in counts] == [("wellness.example.org", 4, 1)]
        users = {r.user_id: r.display_name for r in spark.read.parquet(f"{out}/qa_users.parquet").collect()}
        assert users == {1: "a > b", 2: 'say "hi" -->', 5: "line\nkept space/", 7: ""}
