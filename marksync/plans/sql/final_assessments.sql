-- Activity items flagged as each program's final assessment by name.
SELECT id, courseid, itemmodule, activityname, itemname,
       coalesce(lower(rtrim(activityname)) IN ('final examination', 'final exam', 'final quiz',
                                               'final capstone', 'capstone', 'final project',
                                               'final examination verification')
                OR starts_with(lower(rtrim(activityname)), 'final exam part ')
                OR starts_with(lower(rtrim(activityname)), 'final exam v'), false) AS letter_final,
       coalesce(lower(rtrim(itemname)) IN ('final examination', 'final exam', 'final quiz',
                                           'final capstone', 'capstone', 'final project')
                OR starts_with(lower(rtrim(itemname)), 'final exam part '), false) AS pass_final
FROM grade_items WHERE itemtype = 'mod'
