-- needs: report_overview
SELECT num_companies, num_categories FROM report_overview
