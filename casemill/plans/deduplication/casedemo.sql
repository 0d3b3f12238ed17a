-- uses: drugname_lists, reaction_lists
SELECT r.caseid, r.caseversion, r.i_f_code, r.event_dt, r.age, r.sex, r.reporter_country, r.primaryid,
       (SELECT drugname_list FROM drugname_lists WHERE era = 'current' AND report_id = r.primaryid) AS drugname_list,
       (SELECT reac_pt_list FROM reaction_lists WHERE era = 'current' AND report_id = r.primaryid) AS reac_pt_list,
       r.fda_dt
FROM demo r
