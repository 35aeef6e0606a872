-- needs: transform_report
SELECT * FROM transform_report
WHERE metric IN ('raw_rows', 'cleaned_rows', 'duplicates_dropped', 'final_rows')
