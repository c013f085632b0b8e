-- One section search per distinct section of unposted rows without a section id.
SELECT coursenumber, sectionnumber,
       json_object('searchCourseSectionProfileRequestDetail', json_object(
           'paginationConstruct', json_object('pageNumber', '1', 'pageSize', '250'),
           'courseSectionSearchCriteria', json_object(
               'courseCode', coursenumber,
               'advancedCriteria', json_object('sectionCode', sectionnumber)))) AS body
FROM (SELECT DISTINCT coursenumber, sectionnumber FROM ledger
      WHERE poststatus = 0 AND csobjectid IS NULL)
