-- uses: drugname_lists, reaction_lists
SELECT r.case_no, r.i_f_cod, r.event_dt, r.age, r.gndr_cod, r.reporter_country, r.isr,
       (SELECT drugname_list FROM drugname_lists WHERE era = 'legacy' AND report_id = r.isr) AS drugname_list,
       (SELECT reac_pt_list FROM reaction_lists WHERE era = 'legacy' AND report_id = r.isr) AS reac_pt_list,
       r.fda_dt
FROM demo_legacy r
