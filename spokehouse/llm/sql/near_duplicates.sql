with recursive shingles as (
    select distinct doc_id,
        unnest([words[i:i + 4] for i in range(1, greatest(len(words) - 3, 2))]) as shingle
    from document_words where len(words) > 0
),
sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id) group by doc_id
),
sized as (select * from shingles join sizes using (doc_id)),
links as (
    select a.doc_id, b.doc_id as other
    from sized as a join sized as b using (shingle)
    group by a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    having 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select reached.doc_id, links.other from reached join links on reached.other = links.doc_id
)
select doc_id, n_shingles, min(other) as component_id
from sizes join reached using (doc_id) group by all
