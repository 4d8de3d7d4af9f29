-- Projects with the distinct contracts of their sub-projects.
WITH links AS (
    SELECT DISTINCT _id AS project_id, name AS project_name, bizpartnerid AS partner_id,
           if(json_type(part, '$.contractId') LIKE '%BIGINT', try_cast(part ->> 'contractId' AS BIGINT), NULL) AS contract_id
    FROM (SELECT *, try_cast(unnest(subprojects) AS JSON) AS part FROM master_ro WHERE kind = 'contract_project')
), models(code, label) AS (
    VALUES ('CM', '커뮤니티'), ('DP', '사입'), ('CO', '위탁'), ('LI', '라이선스'),
           ('OM', '제작외주'), ('MD', '제조납품'), ('DB', '유통'), ('AG', '운영 위수탁')
)
SELECT links.*, c.businessmodeltype AS bm_type, coalesce(m.label, c.businessmodeltype) AS bm_type_nm
FROM links
LEFT JOIN master_ro c ON c.kind = 'contract' AND c._id = links.contract_id
LEFT JOIN models m ON m.code = c.businessmodeltype
