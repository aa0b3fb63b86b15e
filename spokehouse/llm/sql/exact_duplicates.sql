with normalised as (
    select doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            as content
    from documents
)
select
    doc_id,
    max(doc_id) over equals as keep_id,
    count(*) over equals as group_size,
    doc_id = keep_id as kept,
    sha256(content) as text_sha256
from normalised
window equals as (partition by content)
